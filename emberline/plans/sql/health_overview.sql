WITH services AS (
    SELECT overall_slo_met AS healthy,
        avg_error_rate > 0.8 * error_slo_target OR avg_response_time > 0.8 * response_slo_target
            AS near_target
    FROM ({{indicators}})
)
SELECT *,
    if(total_requests > 0, total_errors / total_requests * 100, 0) AS overall_error_rate,
    if(total_services > 0, healthy_services / total_services * 100, 0) AS health_percentage
FROM (
    SELECT count(*) AS total_services,
        count(*) FILTER (healthy) AS healthy_services,
        count(*) FILTER (NOT healthy AND near_target) AS degraded_services,
        count(*) FILTER (NOT healthy AND NOT near_target) AS violated_services,
        (SELECT coalesce(trunc(sum(total_count)), 0)::BIGINT FROM transaction_metrics)
            AS total_requests,
        (SELECT coalesce(trunc(sum(error_count)), 0)::BIGINT FROM transaction_metrics)
            AS total_errors
    FROM services
)
