SELECT transaction_name AS service_name,
    {{healthy_dimensions}}::DOUBLE * 20 AS health_score,
    CASE
        WHEN health_score < 30 THEN 'critical'
        WHEN health_score < 50 THEN 'poor'
        WHEN health_score < 70 THEN 'fair'
        WHEN health_score < 90 THEN 'good'
        ELSE 'excellent'
    END AS grade
FROM transaction_metrics
GROUP BY transaction_name
