SELECT transaction_name AS service_name,
    avg(m.eb_actual_consumed_percent) AS eb_actual_consumed_percent,
    trunc(avg(m.eb_left_count))::BIGINT AS eb_left_count,
    avg(m.aspirational_eb_actual_consumed_percent) AS aspirational_eb_actual_consumed_percent,
    coalesce({{burn}}, 0) AS burn_rate,
    last(m.eb_health ORDER BY timestamp, m.eb_health) AS eb_health,
    avg(error_rate) AS avg_error_rate,
    trunc(sum(total_count))::BIGINT AS total_requests
FROM transaction_metrics AS m
WHERE m.eb_actual_consumed_percent >= 100 OR m.eb_left_count < 0
GROUP BY transaction_name
ORDER BY printf('%.10e', burn_rate)::DOUBLE DESC, service_name
