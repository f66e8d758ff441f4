SELECT transaction_name AS service_name,
    max((timestamp, eb_health, response_health))[2] AS eb_health_status,
    max((timestamp, eb_health, response_health))[3] AS response_health_status,
    avg(error_rate) AS avg_error_rate,
    trunc(sum(total_count))::BIGINT AS total_requests,
    count(*) FILTER (eb_health = 'HEALTHY') AS healthy_hours
FROM transaction_metrics
GROUP BY transaction_name
