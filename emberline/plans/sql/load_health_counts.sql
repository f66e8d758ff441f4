SELECT count(*) AS total_rows,
    count(*) FILTER (eb_health = 'UNHEALTHY') AS unhealthy_rows,
    count(*) FILTER (error_rate / nullif(short_target_slo, 0) * 100 > 2) AS high_burn_rows
FROM transaction_metrics
