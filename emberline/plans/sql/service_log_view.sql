SELECT transaction_name AS service_name, timestamp AS record_time,
    total_count, error_count, error_rate,
    avg_response_time AS response_time_avg,
    percentile_50 AS response_time_p50,
    percentile_95 AS response_time_p95,
    percentile_99 AS response_time_p99,
    short_target_slo AS target_error_slo_perc,
    response_slo AS target_response_slo_sec
FROM transaction_metrics
WHERE timestamp >= {{latest}} - INTERVAL 12 DAY
