SELECT error_codes AS error_code,
    coalesce(sum(error_count), 0)::BIGINT AS total_errors,
    count(*) AS log_rows,
    count(DISTINCT service_name) AS affected_services
FROM error_logs
WHERE error_codes IS NOT NULL
GROUP BY error_codes
ORDER BY total_errors DESC, error_code
LIMIT 10
