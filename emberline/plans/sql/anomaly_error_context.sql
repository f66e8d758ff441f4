WITH spikes AS (
    SELECT service_name, date_trunc('hour', timestamp) AS hour_start,
        max(error_rate) AS peak_error_rate, max(error_z) AS peak_zscore
    FROM ({{zscores}})
    WHERE error_z > 2 AND timestamp <> TIMESTAMP '1970-01-01'
    GROUP BY 1, 2
),
codes AS (
    SELECT service_name, date_trunc('hour', record_time) AS hour_start, error_codes,
        count(*) AS entries, coalesce(sum(error_count), 0) AS errors
    FROM error_logs
    GROUP BY 1, 2, 3
)
SELECT service_name, hour_start, peak_error_rate, peak_zscore,
    coalesce(sum(entries), 0)::BIGINT AS log_rows,
    coalesce(sum(errors), 0)::BIGINT AS logged_errors,
    first(error_codes ORDER BY errors DESC, error_codes) FILTER (error_codes IS NOT NULL)
        AS top_error_code
FROM spikes LEFT JOIN codes USING (service_name, hour_start)
GROUP BY 1, 2, 3, 4
