SELECT transaction_name AS service_name,
    coalesce({{burn}}, 0) AS burn_rate,
    CASE
        WHEN burn_rate > 100 THEN 'extreme'
        WHEN burn_rate > 5 THEN 'critical'
        WHEN burn_rate > 2 THEN 'high_risk'
        WHEN burn_rate >= 1 THEN 'warning'
        ELSE 'healthy'
    END AS band
FROM transaction_metrics
GROUP BY transaction_name
