SELECT transaction_name AS service_name, application_id, transaction_id,
    timestamp AS record_time, total_count
FROM transaction_metrics
ORDER BY record_time DESC, total_count DESC, service_name, application_id, transaction_id
LIMIT 3
