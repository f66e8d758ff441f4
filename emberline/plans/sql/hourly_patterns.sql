SELECT transaction_name AS service_name, hour(timestamp)::INTEGER AS hour_of_day,
    avg(error_rate) AS error_rate,
    avg(avg_response_time) AS response_time_avg,
    trunc(sum(total_count))::BIGINT AS total_count
FROM transaction_metrics
GROUP BY 1, 2
