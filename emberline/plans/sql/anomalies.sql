SELECT service_name, timestamp,
    if(abs(error_z) > 2, ['error_rate'], []) || if(abs(latency_z) > 2, ['response_time'], [])
        AS anomaly_type,
    error_rate, abs(error_z) AS error_rate_zscore,
    response_time, abs(latency_z) AS response_time_zscore
FROM ({{zscores}})
WHERE abs(error_z) > 2 OR abs(latency_z) > 2
ORDER BY service_name, timestamp
