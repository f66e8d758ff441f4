SELECT transaction_name AS service_name, avg(error_rate) AS avg_error_rate,
    max(short_target_slo) AS slo_target, {{burn}} AS calculated_burn_rate
FROM transaction_metrics
WHERE error_rate > 0
GROUP BY transaction_name
