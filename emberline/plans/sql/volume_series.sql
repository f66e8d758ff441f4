SELECT transaction_name AS service_name, timestamp,
    trunc(total_count)::BIGINT AS total_requests, trunc(error_count)::BIGINT AS errors,
    error_rate, avg_response_time AS response_time
FROM ({{this_week}})
ORDER BY service_name, timestamp
