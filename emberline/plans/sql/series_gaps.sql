WITH hours AS (
    SELECT DISTINCT application_id, transaction_name AS service_name,
        date_trunc('hour', timestamp) AS hour
    FROM transaction_metrics
    WHERE timestamp <> TIMESTAMP '1970-01-01'
),
steps AS (
    SELECT *, date_diff('hour', hour, lead(hour) OVER series) - 1 AS gap
    FROM hours
    WINDOW series AS (PARTITION BY application_id, service_name ORDER BY hour)
)
SELECT application_id, service_name, min(hour) AS first_hour, max(hour) AS last_hour,
    count(*) AS observed_hours,
    date_diff('hour', min(hour), max(hour)) + 1 - count(*) AS missing_hours,
    count(*) FILTER (gap > 0) AS gap_count,
    coalesce(max(gap), 0) AS longest_gap_hours,
    date_diff('hour', max(hour), (SELECT max(hour) FROM hours)) AS silent_hours
FROM steps
GROUP BY application_id, service_name
