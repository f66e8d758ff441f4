SELECT transaction_name AS service_name, {{burn_figures}}
FROM transaction_metrics
GROUP BY transaction_name
HAVING avg_burn_rate > 0
ORDER BY printf('%.10e', avg_burn_rate)::DOUBLE DESC, service_name
LIMIT 10
