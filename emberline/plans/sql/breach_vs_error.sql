SELECT transaction_name AS service_name,
    avg(response_error_rate) AS avg_breach_rate,
    avg(error_rate) AS avg_error_rate,
    trunc(avg(response_breach_count))::BIGINT AS avg_breach_count,
    trunc(avg(error_count))::BIGINT AS avg_error_count,
    avg(percentile_95) AS avg_p95,
    CASE
        WHEN avg_breach_rate > avg_error_rate THEN 'LATENCY_ISSUE'
        WHEN avg_breach_rate < avg_error_rate THEN 'RELIABILITY_ISSUE'
        ELSE 'BALANCED'
    END AS issue_type
FROM transaction_metrics
GROUP BY transaction_name
ORDER BY printf('%.10e', avg_breach_rate)::DOUBLE DESC, service_name
