SELECT 'transaction_metrics' AS table_name, count(*) AS total_rows,
    count(*) - count(error_rate) AS null_error_rate,
    count(*) - count(avg_response_time) AS null_response_time,
    count(*) - count(short_target_slo) AS null_slo_target,
    count(*) FILTER (total_count = 0) AS zero_requests
FROM transaction_metrics
UNION ALL
SELECT 'service_logs', count(*),
    count(*) - count(error_rate),
    count(*) - count(response_time_avg),
    count(*) - count(target_error_slo_perc),
    count(*) FILTER (total_count = 0)
FROM service_logs
