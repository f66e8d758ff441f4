SELECT id, service_name, record_time, error_codes,
    if(error_count = trunc(error_count), try_cast(error_count AS BIGINT), NULL) AS error_count,
    error_details
FROM ({{judged_hits}})
WHERE reason IS NULL AND log_kind = 'error'
