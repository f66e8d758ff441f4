SELECT transaction_name AS service_name,
    avg(error_rate) / nullif(max(short_target_slo), 0) AS burn_rate
FROM transaction_metrics
GROUP BY transaction_name
ORDER BY printf('%.10e', burn_rate)::DOUBLE DESC NULLS LAST, service_name
LIMIT 10
