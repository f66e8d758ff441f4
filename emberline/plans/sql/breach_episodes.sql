WITH hours AS (
    SELECT application_id, transaction_name AS service_name, date_trunc('hour', timestamp) AS hour,
        bool_or(eb_breached) AS failing, bool_or(response_breached) AS slow,
        max(error_rate) AS error_rate, max(error_count) AS errors
    FROM transaction_metrics
    WHERE (eb_breached OR response_breached) AND timestamp <> TIMESTAMP '1970-01-01'
    GROUP BY 1, 2, 3
),
marked AS (
    SELECT *, lag(hour) OVER series IS DISTINCT FROM hour - INTERVAL 1 HOUR AS starts_episode
    FROM hours
    WINDOW series AS (PARTITION BY application_id, service_name ORDER BY hour)
),
numbered AS (
    SELECT *, count_if(starts_episode) OVER series AS episode
    FROM marked
    WINDOW series AS (PARTITION BY application_id, service_name ORDER BY hour)
)
SELECT application_id, service_name, min(hour) AS start_hour, max(hour) AS end_hour,
    count(*) AS breached_hours,
    CASE
        WHEN bool_or(failing) AND bool_or(slow) THEN 'both'
        WHEN bool_or(failing) THEN 'error'
        ELSE 'latency'
    END AS breach_kind,
    max(error_rate) AS peak_error_rate,
    trunc(sum(errors))::BIGINT AS total_errors,
    max(hour) = date_trunc('hour', {{latest}}) AS is_ongoing
FROM numbered
GROUP BY application_id, service_name, episode
