SELECT transaction_name AS service_name,
    avg(eb_consumed_percent) AS avg_consumed,
    last(eb_health ORDER BY timestamp, eb_health) AS health_status
FROM transaction_metrics
GROUP BY transaction_name
HAVING avg_consumed > 80
