WITH codes AS (
    SELECT service_name, error_codes AS error_code,
        coalesce(sum(error_count) FILTER (is_recent), 0)::BIGINT AS recent_errors,
        coalesce(sum(error_count) FILTER (NOT is_recent), 0)::BIGINT AS baseline_errors
    FROM (SELECT *, record_time >= {{latest}} - INTERVAL 7 DAY AS is_recent FROM error_logs)
    WHERE error_codes IS NOT NULL AND record_time >= {{latest}} - INTERVAL 14 DAY
    GROUP BY service_name, error_codes
    HAVING bool_or(is_recent)
)
SELECT service_name, error_code, max_change_percent, recent_errors, baseline_errors,
    coalesce(recent_errors / nullif(sum(recent_errors) OVER (PARTITION BY service_name), 0) * 100, 0)
        AS share_percent
FROM codes JOIN ({{degraded_this_week}}) USING (service_name)
