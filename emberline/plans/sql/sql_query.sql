SELECT transaction_name, eb_health, response_health,
    count(*) AS hourly_rows, avg(error_rate) AS avg_error_rate, transaction_name AS service_name
FROM transaction_metrics
GROUP BY transaction_name, eb_health, response_health
