SELECT service_name,
    now[1] AS error_rate_recent, was[1] AS error_rate_baseline,
    changes[1] AS error_rate_change_percent,
    now[2] AS response_time_recent, was[2] AS response_time_baseline,
    changes[2] AS response_time_change_percent,
    now[3] AS response_time_p95_recent, was[3] AS response_time_p95_baseline,
    changes[3] AS response_time_p95_change_percent,
    now[4] AS response_time_p99_recent, was[4] AS response_time_p99_baseline,
    changes[4] AS response_time_p99_change_percent,
    requests AS total_requests_recent, errors AS total_errors_recent, severity
FROM ({{degraded_this_week}})
ORDER BY printf('%.10e', max_change_percent)::DOUBLE DESC, service_name
