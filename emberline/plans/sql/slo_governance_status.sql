SELECT transaction_name AS service_name,
    coalesce({{burn}}, 0) AS avg_burn_rate,
    last(eb_health ORDER BY timestamp, eb_health) AS eb_health,
    max(response_health) AS response_health
FROM transaction_metrics
GROUP BY transaction_name
ORDER BY printf('%.10e', avg_burn_rate)::DOUBLE DESC, service_name
