SELECT transaction_name AS service_name, count(*) AS data_points,
    min(timestamp) AS first_time, max(timestamp) AS last_time,
    avg(error_rate) AS error_rate_mean,
    stddev_samp(error_rate) AS error_rate_std,
    min(error_rate) AS error_rate_min,
    max(error_rate) AS error_rate_max,
    quantile_cont(error_rate, 0.5) AS error_rate_p50,
    quantile_cont(error_rate, 0.95) AS error_rate_p95,
    quantile_cont(error_rate, 0.99) AS error_rate_p99,
    avg(avg_response_time) AS response_time_mean,
    stddev_samp(avg_response_time) AS response_time_std,
    min(avg_response_time) AS response_time_min,
    max(avg_response_time) AS response_time_max,
    quantile_cont(avg_response_time, 0.5) AS response_time_p50,
    quantile_cont(avg_response_time, 0.95) AS response_time_p95,
    quantile_cont(avg_response_time, 0.99) AS response_time_p99,
    trunc(sum(total_count))::BIGINT AS total_requests,
    avg(total_count) AS avg_requests_per_period,
    trunc(max(total_count))::BIGINT AS peak_requests,
    trunc(min(total_count))::BIGINT AS min_requests
FROM transaction_metrics
GROUP BY transaction_name
