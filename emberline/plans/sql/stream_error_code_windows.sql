SELECT time_bucket(INTERVAL 30 MINUTE, record_time) AS window_start, error_codes AS error_code,
    count(*) AS log_rows, coalesce(sum(error_count), 0)::BIGINT AS total_errors
FROM (SELECT DISTINCT * FROM error_logs)
WHERE error_codes IS NOT NULL
GROUP BY 1, 2
