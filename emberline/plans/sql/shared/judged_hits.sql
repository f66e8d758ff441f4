-- Every hit of the search exports with its values, and the reason to drop it if it is invalid.
WITH exports AS (
    SELECT export_id, log_kind,
        json_extract(CASE WHEN json_valid(body) THEN body::JSON END, '$.hits.hits[*]') AS hits
    FROM search_exports
),
hits AS (
    SELECT *, hit -> '$._source.scripted_metric' AS scripted, hit -> '$.fields' AS fields
    FROM (
        SELECT export_id, log_kind,
            (generate_subscripts(hits, 1) - 1)::INTEGER AS hit_index, unnest(hits) AS hit
        FROM exports
    )
),
chosen AS (
    SELECT *,
        if((scripted ->> 'app_id') IS NULL, fields -> '$.app_id[0]', scripted -> 'app_id')
            AS raw_app_id,
        if((scripted ->> 'sid') IS NULL, fields -> '$.sid[0]', scripted -> 'sid')
            AS raw_sid,
        if((scripted ->> 'service_name') IS NULL, fields -> '$.service_name[0]', scripted -> 'service_name')
            AS raw_service_name,
        if((scripted ->> 'record_time') IS NULL, fields -> '$.record_time[0]', scripted -> 'record_time')
            AS raw_record_time,
        if((scripted ->> 'total_count') IS NULL, fields -> '$.total_count[0]', scripted -> 'total_count')
            AS raw_total_count,
        if((scripted ->> 'error_count') IS NULL, fields -> '$.error_count[0]', scripted -> 'error_count')
            AS raw_error_count,
        if((scripted ->> 'error_rate') IS NULL, fields -> '$.error_rate[0]', scripted -> 'error_rate')
            AS raw_error_rate,
        if((scripted ->> 'response_time_avg') IS NULL, fields -> '$.response_time_avg[0]', scripted -> 'response_time_avg')
            AS raw_response_time_avg,
        if((scripted ->> 'response_time_p50') IS NULL, fields -> '$.response_time_p50[0]', scripted -> 'response_time_p50')
            AS raw_response_time_p50,
        if((scripted ->> 'response_time_p95') IS NULL, fields -> '$.response_time_p95[0]', scripted -> 'response_time_p95')
            AS raw_response_time_p95,
        if((scripted ->> 'response_time_p99') IS NULL, fields -> '$.response_time_p99[0]', scripted -> 'response_time_p99')
            AS raw_response_time_p99,
        if((scripted ->> 'target_error_slo_perc') IS NULL, fields -> '$.target_error_slo_perc[0]', scripted -> 'target_error_slo_perc')
            AS raw_target_error_slo_perc,
        if((scripted ->> 'target_response_slo_sec') IS NULL, fields -> '$.target_response_slo_sec[0]', scripted -> 'target_response_slo_sec')
            AS raw_target_response_slo_sec,
        if((scripted ->> 'error_codes') IS NULL, fields -> '$.error_codes[0]', scripted -> 'error_codes')
            AS raw_error_codes,
        if((scripted ->> 'error_details') IS NULL, fields -> '$.error_details[0]', scripted -> 'error_details')
            AS raw_error_details
    FROM hits
)
SELECT export_id, hit_index, log_kind, hit ->> '$._id' AS id,
    try_cast(raw_app_id::VARCHAR AS BIGINT) AS app_id,
    try_cast(raw_sid::VARCHAR AS BIGINT) AS sid,
    if(json_type(raw_service_name) = 'VARCHAR', raw_service_name ->> '$', NULL) AS service_name,
    CASE
        WHEN regexp_full_match(raw_record_time ->> '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?')
        THEN try_cast(rtrim(raw_record_time ->> '$', 'Z') AS TIMESTAMP)
    END AS record_time,
    try_cast(raw_total_count::VARCHAR AS DOUBLE) AS total_count,
    try_cast(raw_error_count::VARCHAR AS DOUBLE) AS error_count,
    try_cast(raw_error_rate::VARCHAR AS DOUBLE) AS error_rate,
    try_cast(raw_response_time_avg::VARCHAR AS DOUBLE) AS response_time_avg,
    try_cast(raw_response_time_p50::VARCHAR AS DOUBLE) AS response_time_p50,
    try_cast(raw_response_time_p95::VARCHAR AS DOUBLE) AS response_time_p95,
    try_cast(raw_response_time_p99::VARCHAR AS DOUBLE) AS response_time_p99,
    try_cast(raw_target_error_slo_perc::VARCHAR AS DOUBLE) AS target_error_slo_perc,
    try_cast(raw_target_response_slo_sec::VARCHAR AS DOUBLE) AS target_response_slo_sec,
    if(json_type(raw_error_codes) = 'VARCHAR', raw_error_codes ->> '$', NULL) AS error_codes,
    if(json_type(raw_error_details) = 'VARCHAR', raw_error_details ->> '$', NULL) AS error_details,
    CASE
        WHEN json_type(scripted) IS DISTINCT FROM 'OBJECT'
            AND json_type(fields) IS DISTINCT FROM 'OBJECT' THEN 'missing_fields'
        WHEN record_time IS NULL THEN 'invalid_timestamp'
        WHEN id IS NULL THEN 'null_id'
    END AS reason
FROM chosen
