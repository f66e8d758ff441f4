SELECT service_name, avg_error_rate, total_errors, total_requests, error_slo_target,
    error_slo_met AS slo_met
FROM ({{indicators}})
WHERE avg_error_rate > 0
ORDER BY printf('%.10e', avg_error_rate)::DOUBLE DESC, service_name
LIMIT 10
