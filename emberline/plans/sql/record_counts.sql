SELECT 'transaction_metrics' AS table_name, count(*) AS total_rows,
    count(*) - count(nullif(transaction_name, '')) AS unnamed_rows
FROM transaction_metrics
UNION ALL
SELECT 'service_logs', count(*), count(*) - count(nullif(service_name, '')) FROM service_logs
UNION ALL
SELECT 'error_logs', count(*), count(*) - count(nullif(service_name, '')) FROM error_logs
