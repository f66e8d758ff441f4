SELECT error_codes AS error_code,
    row_number() OVER (
        PARTITION BY error_codes
        ORDER BY record_time DESC, id, error_count NULLS FIRST, service_name NULLS FIRST,
            error_details NULLS FIRST
    )::INTEGER AS recency,
    id, service_name, record_time, error_count, error_details
FROM error_logs
WHERE error_codes IS NOT NULL
QUALIFY recency <= 5
