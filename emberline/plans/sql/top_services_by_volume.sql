SELECT service_name, total_requests, avg_error_rate, avg_response_time
FROM ({{indicators}})
ORDER BY total_requests DESC, service_name
LIMIT 10
