WITH counts AS (
    SELECT 'transaction_metrics' AS table_name, count(*) - count(COLUMNS(*))
    FROM (
        SELECT transaction_name, timestamp, avg_response_time, error_rate, success_rate,
            total_count, error_count, success_count, short_target_slo, response_slo,
            percentile_50, percentile_95, percentile_99, eb_consumed_percent, eb_health,
            aspirational_slo, timeliness_health
        FROM transaction_metrics
    )
    UNION ALL BY NAME
    SELECT 'service_logs' AS table_name, count(*) - count(COLUMNS(*))
    FROM (
        SELECT service_name AS transaction_name, record_time AS timestamp,
            response_time_avg AS avg_response_time, error_rate, total_count, error_count,
            target_error_slo_perc AS short_target_slo, target_response_slo_sec AS response_slo,
            response_time_p50 AS percentile_50, response_time_p95 AS percentile_95,
            response_time_p99 AS percentile_99
        FROM service_logs
    )
)
SELECT table_name, field_name, null_rows IS NOT NULL AS is_present, null_rows,
    CASE
        WHEN null_rows IS NULL THEN 'fail'
        WHEN null_rows > 0 AND field_name NOT LIKE 'percentile%' THEN 'warning'
        ELSE 'pass'
    END AS status
FROM counts UNPIVOT INCLUDE NULLS (null_rows FOR field_name IN (COLUMNS(* EXCLUDE (table_name))))
