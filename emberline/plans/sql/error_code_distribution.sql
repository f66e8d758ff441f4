SELECT *, coalesce(total_errors / nullif(sum(total_errors) OVER (), 0) * 100, 0) AS share_percent
FROM (
    SELECT error_codes AS error_code, coalesce(sum(error_count), 0)::BIGINT AS total_errors
    FROM error_logs
    WHERE error_codes IS NOT NULL
        AND record_time >= (SELECT max(record_time) FROM error_logs) - INTERVAL 30 MINUTE
    GROUP BY error_codes
)
