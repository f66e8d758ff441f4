SELECT transaction_name AS service_name, count(*) AS data_points,
    if(count(*) > 1, regr_slope(error_rate, place), 0) AS error_rate_slope,
    if(count(*) > 1, regr_slope(avg_response_time, place), 0) AS response_time_slope
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_name
        ORDER BY timestamp, ingestion_time, error_rate, avg_response_time
    ) AS place
    FROM transaction_metrics
)
GROUP BY transaction_name
