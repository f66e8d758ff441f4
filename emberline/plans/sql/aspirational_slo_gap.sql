SELECT service_name,
    newest[2] AS eb_health, newest[3] AS aspirational_eb_health,
    newest[4] AS response_health, newest[5] AS aspirational_response_health,
    std_eb_consumed, asp_eb_consumed, avg_burn_rate
FROM (
    SELECT transaction_name AS service_name,
        max((timestamp, eb_health, aspirational_eb_health, response_health,
            aspirational_response_health)) AS newest,
        avg(eb_actual_consumed_percent) AS std_eb_consumed,
        avg(aspirational_eb_actual_consumed_percent) AS asp_eb_consumed,
        coalesce({{burn}}, 0) AS avg_burn_rate
    FROM transaction_metrics
    WHERE (eb_health = 'HEALTHY' AND aspirational_eb_health = 'UNHEALTHY')
        OR (response_health = 'HEALTHY' AND aspirational_response_health = 'UNHEALTHY')
    GROUP BY transaction_name
)
