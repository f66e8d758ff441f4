SELECT transaction_name AS service_name,
    max(timestamp) AS last_update,
    avg(success_rate) AS avg_success_rate,
    avg(error_rate) AS avg_error_rate,
    avg(m.avg_response_time) AS avg_response_time,
    avg(percentile_50) AS avg_response_time_p50,
    avg(percentile_95) AS avg_response_time_p95,
    avg(percentile_99) AS avg_response_time_p99,
    trunc(sum(total_count))::BIGINT AS total_requests,
    trunc(sum(error_count))::BIGINT AS total_errors,
    max(short_target_slo) AS error_slo_target,
    max(response_slo) AS response_slo_target,
    avg_error_rate <= error_slo_target AS error_slo_met,
    avg(m.avg_response_time) <= response_slo_target AS response_slo_met,
    error_slo_met AND response_slo_met AS overall_slo_met
FROM transaction_metrics AS m
GROUP BY transaction_name
