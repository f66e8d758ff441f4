SELECT service_name, healthy_dimensions, healthy_dimensions / 5 * 100 AS health_score,
    newest[2] AS eb_health, newest[3] AS response_health, newest[4] AS timeliness_health,
    newest[5] AS aspirational_eb_health, newest[6] AS aspirational_response_health, avg_burn_rate
FROM (
    SELECT transaction_name AS service_name,
        {{healthy_dimensions}} AS healthy_dimensions,
        max((timestamp, eb_health, response_health, timeliness_health, aspirational_eb_health,
            aspirational_response_health)) AS newest,
        coalesce({{burn}}, 0) AS avg_burn_rate
    FROM transaction_metrics
    GROUP BY transaction_name
)
ORDER BY printf('%.10e', avg_burn_rate)::DOUBLE DESC, service_name
