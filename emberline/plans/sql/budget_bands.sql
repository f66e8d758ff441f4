SELECT transaction_name AS service_name,
    avg(eb_left_percent) AS avg_eb_left,
    CASE
        WHEN avg_eb_left <= 0 THEN 'exhausted'
        WHEN avg_eb_left < 10 THEN 'critical'
        WHEN avg_eb_left < 20 THEN 'high_risk'
        WHEN avg_eb_left <= 50 THEN 'warning'
        ELSE 'healthy'
    END AS band
FROM transaction_metrics
GROUP BY transaction_name
