WITH delays AS (
    SELECT application_id, transaction_name, date_trunc('hour', timestamp) AS hour_start,
        (epoch_us(ingestion_time) - epoch_us(hour_start)) / 1e6 - 3600 AS delay
    FROM transaction_metrics
    WHERE timestamp <> '1970-01-01'
),
all_loads AS (
    SELECT application_id, count(*) AS hourly_rows, min(delay) AS delay_min,
        avg(delay) AS delay_mean, quantile_cont(delay, 0.5) AS delay_p50,
        quantile_cont(delay, 0.95) AS delay_p95, quantile_cont(delay, 0.99) AS delay_p99,
        max(delay) AS delay_max
    FROM delays
    GROUP BY application_id
),
first_loads AS (
    SELECT application_id, count(*) AS service_hours,
        quantile_cont(delay, 0.95) AS first_load_p95, max(delay) AS first_load_max
    FROM (SELECT * REPLACE (min(delay) AS delay) FROM delays GROUP BY ALL)
    GROUP BY application_id
)
SELECT * FROM all_loads JOIN first_loads USING (application_id)
