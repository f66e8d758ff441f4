SELECT min(timestamp) AS min_time, max(timestamp) AS max_time,
    count(DISTINCT timestamp::DATE) AS unique_days,
    count(DISTINCT transaction_name) AS unique_services
FROM transaction_metrics
