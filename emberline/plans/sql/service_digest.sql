SELECT transaction_name AS service_name,
    max(timestamp) AS last_update,
    trunc(sum(total_count))::BIGINT AS total_requests,
    avg(error_rate) AS avg_error_rate,
    avg(avg_response_time) AS avg_response_time,
    {{burn}} AS burn_rate
FROM transaction_metrics
GROUP BY transaction_name
