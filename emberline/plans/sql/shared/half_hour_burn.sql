SELECT service_name,
    30 AS time_window_minutes,
    if(total_requests > 0, total_errors / total_requests * 100, 0) AS actual_error_rate,
    error_slo_target,
    if(error_slo_target > 0, actual_error_rate / error_slo_target, 0) AS burn_rate,
    CASE
        WHEN burn_rate < 1 THEN 'healthy'
        WHEN burn_rate < 2 THEN 'warning'
        WHEN burn_rate < 10 THEN 'critical'
        ELSE 'emergency'
    END AS severity,
    total_requests, total_errors
FROM (
    SELECT transaction_name AS service_name,
        trunc(sum(total_count))::BIGINT AS total_requests,
        trunc(sum(error_count))::BIGINT AS total_errors,
        last(short_target_slo ORDER BY timestamp, short_target_slo) AS error_slo_target
    FROM transaction_metrics
    WHERE timestamp >= {{latest}} - INTERVAL 30 MINUTE
    GROUP BY transaction_name
)
