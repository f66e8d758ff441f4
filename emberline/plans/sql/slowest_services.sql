SELECT service_name, avg_response_time,
    avg_response_time_p50, avg_response_time_p95, avg_response_time_p99,
    response_slo_target, total_requests, avg_response_time_p99 <= response_slo_target AS slo_met
FROM ({{indicators}})
ORDER BY printf('%.10e', avg_response_time_p99)::DOUBLE DESC, service_name
LIMIT 10
