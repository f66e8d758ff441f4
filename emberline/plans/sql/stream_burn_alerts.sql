SELECT application_id, transaction_name AS service_name, timestamp,
    max(coalesce(error_rate / nullif(short_target_slo, 0) * 100, 0)) AS peak_burn_rate,
    bool_or(eb_actual_consumed_percent >= 100 OR eb_left_count < 0) AS budget_exhausted,
    CASE
        WHEN peak_burn_rate > 5 THEN 'critical'
        WHEN peak_burn_rate > 2 THEN 'high_risk'
        ELSE 'budget_only'
    END AS alert_level
FROM ({{message_rows}})
WHERE timestamp <> TIMESTAMP '1970-01-01'
GROUP BY 1, 2, 3
HAVING budget_exhausted OR peak_burn_rate > 2
