SELECT *
FROM (
    SELECT request_id, (generate_subscripts(service_names, 1) - 1)::INTEGER AS list_index,
        unnest(service_names) AS service_name
    FROM comparison_requests
)
JOIN (
    SELECT transaction_name AS service_name,
        avg(error_rate) AS avg_error_rate,
        avg(avg_response_time) AS avg_response_time,
        trunc(sum(total_count))::BIGINT AS total_requests,
        trunc(sum(error_count))::BIGINT AS total_errors,
        max((timestamp, short_target_slo, response_slo))[2] AS error_rate_target,
        max((timestamp, short_target_slo, response_slo))[3] AS response_time_target
    FROM transaction_metrics
    GROUP BY transaction_name
) USING (service_name)
