SELECT transaction_name AS service_name, timestamp::DATE AS metric_date, count(*) AS hourly_rows,
    trunc(sum(total_count))::BIGINT AS total_requests,
    trunc(sum(error_count))::BIGINT AS total_errors,
    if(total_requests > 0, total_errors / total_requests * 100, 0) AS error_rate,
    if(total_requests > 0, sum(sum_response_time) / total_requests, 0) AS response_time,
    avg(percentile_95) AS avg_p95,
    avg(percentile_99) AS avg_p99,
    coalesce({{burn}}, 0) AS burn_rate
FROM transaction_metrics
WHERE timestamp <> TIMESTAMP '1970-01-01'
GROUP BY 1, 2
