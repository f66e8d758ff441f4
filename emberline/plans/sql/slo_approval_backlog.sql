SELECT application_id, service_name, eb_slo_status, record_time, burn_rate,
    count(DISTINCT record_time::DATE) FILTER (eb_slo_status <> 'APPROVED')
        OVER (PARTITION BY application_id, service_name) AS unapproved_days
FROM ({{page_records}})
WHERE service_name IS NOT NULL AND eb_slo_status IS NOT NULL AND record_time IS NOT NULL
QUALIFY eb_slo_status <> 'APPROVED' AND 1 = row_number() OVER (
    PARTITION BY application_id, service_name
    ORDER BY record_time DESC, fetched_at DESC, page_id DESC, record_index DESC
)
