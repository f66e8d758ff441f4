WITH tiers AS (
    SELECT transaction_name AS service_name,
        unnest(['standard', 'aspirational']) AS tier,
        unnest([max(short_target_slo), max(aspirational_slo)]) AS target_percent,
        trunc(sum(total_count))::BIGINT AS total_requests,
        trunc(sum(error_count))::BIGINT AS total_errors
    FROM transaction_metrics
    GROUP BY transaction_name
)
SELECT *,
    100 * (1 - total_errors / total_requests) AS observed_availability,
    (100 - target_percent) / 100 * total_requests AS error_budget,
    total_errors / error_budget * 100 AS budget_consumed_percent,
    total_errors <= error_budget AS slo_met
FROM tiers
WHERE total_requests > 0 AND target_percent > 0 AND target_percent < 100
