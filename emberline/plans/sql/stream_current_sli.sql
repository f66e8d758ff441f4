SELECT transaction_name AS service_name, count(*) AS hourly_rows, max(timestamp) AS last_update,
    trunc(sum(total_count))::BIGINT AS total_requests,
    trunc(sum(error_count))::BIGINT AS total_errors,
    avg(error_rate) AS avg_error_rate,
    avg(m.avg_response_time) AS avg_response_time,
    avg(percentile_99) AS avg_response_time_p99,
    coalesce({{burn}}, 0) AS burn_rate,
    avg(error_rate) <= max(short_target_slo) AND avg(m.avg_response_time) <= max(response_slo)
        AS overall_slo_met
FROM ({{message_rows}}) AS m
GROUP BY transaction_name
