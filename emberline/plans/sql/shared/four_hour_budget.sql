SELECT transaction_name AS service_name,
    4 AS time_window_hours,
    trunc(sum(total_count))::BIGINT AS total_requests,
    trunc(sum(error_count))::BIGINT AS total_errors,
    last(short_target_slo ORDER BY timestamp, short_target_slo) AS error_slo_target_percent,
    error_slo_target_percent / 100 * total_requests AS error_budget,
    total_errors AS errors_consumed,
    error_budget - total_errors AS budget_remaining,
    if(error_budget > 0, total_errors / error_budget * 100, 0) AS budget_consumed_percent,
    if(budget_remaining > 0, 'healthy', 'budget_exceeded') AS status
FROM transaction_metrics
WHERE timestamp >= {{latest}} - INTERVAL 4 HOUR
GROUP BY transaction_name
