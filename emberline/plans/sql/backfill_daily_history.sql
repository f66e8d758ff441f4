WITH hours AS (
    SELECT * FROM transaction_metrics
    WHERE timestamp <> '1970-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY application_id, transaction_name, timestamp
        ORDER BY ingestion_time DESC, total_count DESC, error_count DESC
    )
),
hourly AS (
    SELECT application_id, transaction_name AS service_name, timestamp::DATE AS metric_date,
        'hourly' AS source, trunc(sum(total_count))::BIGINT AS total_requests,
        trunc(sum(error_count))::BIGINT AS total_errors
    FROM hours
    GROUP BY 1, 2, 3
),
daily AS (
    SELECT application_id, service_name, record_time::DATE AS metric_date, 'daily' AS source,
        trunc(coalesce(total_count, 0))::BIGINT AS total_requests,
        trunc(coalesce(error_count, 0))::BIGINT AS total_errors
    FROM ({{page_records}})
    WHERE service_name IS NOT NULL AND record_time <> '1970-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY application_id, service_name, metric_date
        ORDER BY fetched_at DESC, page_id DESC, record_index DESC
    )
)
SELECT *, count(*) OVER recent AS days_30d,
    (sum(total_requests) OVER recent)::BIGINT AS requests_30d,
    (sum(total_errors) OVER recent)::BIGINT AS errors_30d,
    (requests_30d - errors_30d) / nullif(requests_30d, 0) * 100 AS availability_30d
FROM (
    FROM hourly
    UNION ALL
    FROM daily ANTI JOIN hourly USING (application_id, service_name, metric_date)
)
WINDOW recent AS (
    PARTITION BY application_id, service_name ORDER BY metric_date RANGE INTERVAL 29 DAYS PRECEDING
)
