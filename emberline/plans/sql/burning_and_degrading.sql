SELECT service_name, burn_rate, max_change_percent, severity
FROM ({{degraded_this_week}})
JOIN (
    SELECT transaction_name AS service_name, {{burn}} AS burn_rate
    FROM transaction_metrics
    GROUP BY transaction_name
) USING (service_name)
WHERE burn_rate > 2
