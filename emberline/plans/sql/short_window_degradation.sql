WITH minutes AS (
    SELECT service_name AS transaction_name, total_count, error_count, error_rate,
        response_time_avg AS avg_response_time,
        response_time_p95 AS percentile_95,
        response_time_p99 AS percentile_99,
        (SELECT max(record_time) FROM service_logs) - record_time AS age
    FROM service_logs
    WHERE service_name IS NOT NULL
),
recent AS (SELECT * FROM minutes WHERE age <= INTERVAL 30 MINUTE),
baseline AS (SELECT * FROM minutes WHERE age > INTERVAL 30 MINUTE AND age <= INTERVAL 60 MINUTE)
SELECT service_name,
    changes[1] AS error_rate_change_percent,
    changes[2] AS response_time_change_percent,
    changes[3] AS response_time_p95_change_percent,
    changes[4] AS response_time_p99_change_percent,
    requests AS total_requests_recent, errors AS total_errors_recent, severity
FROM ({{degraded}})
