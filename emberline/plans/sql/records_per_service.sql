SELECT transaction_name AS service_name, count(*) AS record_count
FROM transaction_metrics
GROUP BY transaction_name
ORDER BY record_count DESC, service_name
LIMIT 20
