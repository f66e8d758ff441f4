WITH services AS (
    SELECT application_id, transaction_name,
        avg(error_rate) <= max(short_target_slo) AND avg(avg_response_time) <= max(response_slo)
            AS healthy,
        coalesce({{burn}}, 0) AS burn_rate,
        sum(total_count) AS requests, sum(error_count) AS errors
    FROM transaction_metrics
    GROUP BY application_id, transaction_name
)
SELECT application_id,
    count(*) AS total_services,
    count(*) FILTER (healthy) AS healthy_services,
    healthy_services / total_services * 100 AS health_percentage,
    trunc(sum(requests))::BIGINT AS total_requests,
    trunc(sum(errors))::BIGINT AS total_errors,
    if(total_requests > 0, total_errors / total_requests * 100, 0) AS overall_error_rate,
    max(burn_rate) AS worst_burn_rate,
    first(transaction_name ORDER BY burn_rate DESC, transaction_name) AS worst_service
FROM services
GROUP BY application_id
