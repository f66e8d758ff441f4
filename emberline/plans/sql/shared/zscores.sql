SELECT transaction_name AS service_name, timestamp, error_rate, avg_response_time AS response_time,
    if(min(error_rate) OVER service = max(error_rate) OVER service, 0,
        (error_rate - avg(error_rate) OVER service) / stddev_samp(error_rate) OVER service
    ) AS error_z,
    if(min(avg_response_time) OVER service = max(avg_response_time) OVER service, 0,
        (avg_response_time - avg(avg_response_time) OVER service)
            / stddev_samp(avg_response_time) OVER service
    ) AS latency_z
FROM transaction_metrics
WINDOW service AS (PARTITION BY transaction_name)
