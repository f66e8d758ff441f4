SELECT service_name,
    CASE
        WHEN risk_score >= 70 THEN 'critical'
        WHEN risk_score >= 50 THEN 'high'
        WHEN risk_score >= 30 THEN 'medium'
        ELSE 'low'
    END AS risk_level,
    risk_score,
    [rule[6] FOR rule IN fired] AS risk_factors,
    * EXCLUDE (service_name, risk_score, fired)
FROM (
    SELECT *, list_sum([rule[2] FOR rule IN fired])::INTEGER AS risk_score
    FROM ({{fired_risk_rules}})
)
WHERE risk_score > 0
