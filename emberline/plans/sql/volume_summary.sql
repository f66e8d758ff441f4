SELECT transaction_name AS service_name, 7 AS time_window_days,
    trunc(sum(total_count))::BIGINT AS total_volume,
    trunc(sum(error_count))::BIGINT AS total_errors,
    avg(error_rate) AS avg_error_rate,
    avg(avg_response_time) AS avg_response_time
FROM ({{this_week}})
GROUP BY transaction_name
