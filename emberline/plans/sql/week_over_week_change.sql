WITH weeks AS (
    SELECT transaction_name AS service_name, timestamp >= {{latest}} - INTERVAL 7 DAY AS is_recent,
        [trunc(sum(total_count)), avg(error_rate), avg(avg_response_time), coalesce({{burn}}, 0)]
            AS figures
    FROM transaction_metrics
    WHERE timestamp >= {{latest}} - INTERVAL 14 DAY
    GROUP BY 1, 2
),
compared AS (
    SELECT service_name, now, was,
        [CASE
            WHEN now IS NULL OR was IS NULL THEN NULL
            WHEN was[i] = 0 THEN if(now[i] > 0, 100, 0)
            ELSE (now[i] - was[i]) / was[i] * 100
        END FOR i IN [1, 2, 3, 4]] AS changes
    FROM (SELECT service_name, figures AS now FROM weeks WHERE is_recent)
    FULL JOIN (SELECT service_name, figures AS was FROM weeks WHERE NOT is_recent)
        USING (service_name)
)
SELECT service_name,
    coalesce(now[1], 0)::BIGINT AS requests_recent,
    coalesce(was[1], 0)::BIGINT AS requests_baseline,
    changes[1] AS volume_change_percent,
    changes[2] AS error_rate_change_percent,
    changes[3] AS response_time_change_percent,
    now[4] AS burn_recent, was[4] AS burn_baseline,
    CASE
        WHEN was IS NULL THEN 'new'
        WHEN now IS NULL THEN 'gone'
        WHEN changes[4] > 20 THEN 'increasing'
        WHEN changes[4] < -20 THEN 'decreasing'
        ELSE 'stable'
    END AS burn_trend
FROM compared
