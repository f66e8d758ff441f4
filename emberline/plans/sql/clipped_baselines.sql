WITH RECURSIVE passes AS (
    SELECT transaction_name AS service_name, count(*) AS data_points,
        list(avg_response_time) AS kept, 0 AS rounds
    FROM transaction_metrics
    WHERE total_count > 0
    GROUP BY transaction_name
    UNION ALL
    SELECT service_name, data_points, near, rounds + 1
    FROM (
        SELECT *, [x FOR x IN kept IF abs(x - mean) <= 2 * deviation] AS near
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
        WHERE rounds < 10 AND list_min(kept) < list_max(kept)
    )
    WHERE len(near) < len(kept)
)
SELECT service_name, data_points, len(kept) AS kept_points, rounds,
    list_avg(kept) AS baseline_mean, list_stddev_samp(kept) AS baseline_std
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY service_name)
