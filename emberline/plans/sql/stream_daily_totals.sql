SELECT application_id, timestamp::DATE AS metric_date,
    count(*) AS service_hours,
    count(DISTINCT transaction_name) AS services,
    count(*) FILTER (eb_or_response_breached) AS breached_hours,
    trunc(sum(total_count))::BIGINT AS total_requests,
    trunc(sum(error_count))::BIGINT AS total_errors,
    if(total_requests > 0, total_errors / total_requests * 100, 0) AS error_rate
FROM ({{current_message_rows}})
GROUP BY 1, 2
