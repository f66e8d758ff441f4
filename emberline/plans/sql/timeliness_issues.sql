SELECT transaction_name AS service_name, timeliness_health,
    last(response_health ORDER BY timestamp, response_health) AS response_health,
    avg(timeliness_consumed_percent) AS avg_timeliness_consumed,
    avg(percentile_95) AS avg_p95,
    avg(error_rate) AS avg_error_rate
FROM transaction_metrics
WHERE timeliness_health = 'UNHEALTHY'
GROUP BY transaction_name, timeliness_health
