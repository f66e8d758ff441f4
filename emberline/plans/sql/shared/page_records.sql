-- Every element of the daily pages with its main values; missing and mistyped ones are null.
SELECT application_id, fetched_at, page_id, record_index,
    if(json_type(item, '$.key') = 'VARCHAR', item ->> '$.key', NULL) AS record_key,
    if(json_type(item, '$.transactionName') = 'VARCHAR', item ->> '$.transactionName', NULL) AS service_name,
    if(json_type(item, '$.timestampStr') = 'VARCHAR', {{item_time}}, NULL) AS record_time,
    try_cast((item -> '$.totalCount')::VARCHAR AS DOUBLE) AS total_count,
    try_cast((item -> '$.errorCount')::VARCHAR AS DOUBLE) AS error_count,
    try_cast((item -> '$.errorRate')::VARCHAR AS DOUBLE) AS error_rate,
    try_cast((item -> '$.burnRate')::VARCHAR AS DOUBLE) AS burn_rate,
    try_cast((item -> '$.avgResponseTime')::VARCHAR AS DOUBLE) AS response_time_avg,
    try_cast((item -> '$.avgPercentiles."95.0"')::VARCHAR AS DOUBLE) AS response_time_p95,
    try_cast((item -> '$.avgPercentiles."99.0"')::VARCHAR AS DOUBLE) AS response_time_p99,
    try_cast((item -> '$.shortTargetSLO')::VARCHAR AS DOUBLE) AS target_error_slo_perc,
    try_cast((item -> '$.responseSlo')::VARCHAR AS DOUBLE) AS target_response_slo_sec,
    try_cast((item -> '$.aspirationalSLO')::VARCHAR AS DOUBLE) AS aspirational_slo,
    if(json_type(item, '$.ebHealth') = 'VARCHAR', item ->> '$.ebHealth', NULL) AS eb_health,
    if(json_type(item, '$.responseHealth') = 'VARCHAR', item ->> '$.responseHealth', NULL) AS response_health,
    if(json_type(item, '$.timelinessHealth') = 'VARCHAR', item ->> '$.timelinessHealth', NULL) AS timeliness_health,
    if(json_type(item, '$.aspirationalEBHealth') = 'VARCHAR', item ->> '$.aspirationalEBHealth', NULL) AS aspirational_eb_health,
    if(json_type(item, '$.ebSloStatus') = 'VARCHAR', item ->> '$.ebSloStatus', NULL) AS eb_slo_status
FROM ({{page_items}})
