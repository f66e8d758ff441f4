SELECT service_name,
    avg_success_rate AS success_rate,
    avg_error_rate AS error_rate,
    avg_response_time AS response_time_avg,
    avg_response_time_p50 AS response_time_p50,
    avg_response_time_p95 AS response_time_p95,
    avg_response_time_p99 AS response_time_p99,
    history.total_requests,
    history.error_slo_target AS error_rate_target,
    response_slo_target AS response_time_target,
    error_slo_met, response_slo_met, overall_slo_met,
    error_budget, budget_remaining, budget_consumed_percent, status AS budget_status,
    burn_rate, severity AS burn_severity
FROM ({{indicators}}) AS history
LEFT JOIN ({{four_hour_budget}}) USING (service_name)
LEFT JOIN ({{half_hour_burn}}) USING (service_name)
