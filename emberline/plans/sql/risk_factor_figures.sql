SELECT service_name, rule[1] AS risk_factor, rule[2] AS points, rule[3] AS observed,
    rule[4] AS threshold, rule[5] AS target, rule[6] AS message
FROM (SELECT service_name, unnest(fired) AS rule FROM ({{fired_risk_rules}}))
