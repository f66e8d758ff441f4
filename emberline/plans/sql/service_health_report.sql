WITH week AS (
    SELECT {{period_figures}},
        coalesce({{burn}}, 0) AS burn_rate,
        {{healthy_dimensions}}::DOUBLE * 20 AS health_score,
        bool_or(eb_actual_consumed_percent >= 100 OR eb_left_count < 0) AS budget_exhausted,
        bool_or((eb_health = 'HEALTHY' AND aspirational_eb_health = 'UNHEALTHY')
            OR (response_health = 'HEALTHY' AND aspirational_response_health = 'UNHEALTHY')
        ) AS aspirational_gap,
        avg(error_rate) > max(short_target_slo) OR avg(avg_response_time) > max(response_slo)
            AS breached
    FROM ({{this_week}})
    GROUP BY 1
),
earlier AS (SELECT {{period_figures}} FROM ({{last_week}}) GROUP BY 1)
SELECT service_name, week.requests AS total_requests, week.errors AS total_errors,
    week.means[4] AS avg_p99, burn_rate, health_score, budget_exhausted, aspirational_gap,
    list_bool_or([week.means[i] > 1.2 * earlier.means[i] FOR i IN [1, 2, 3, 4]]) IS TRUE
        AS degrading,
    CASE
        WHEN breached THEN 'BREACHED'
        WHEN burn_rate > 2 OR budget_exhausted OR aspirational_gap THEN 'AT RISK'
        WHEN degrading THEN 'DEGRADING'
        ELSE 'COMPLIANT'
    END AS slo_status
FROM week LEFT JOIN earlier USING (service_name)
