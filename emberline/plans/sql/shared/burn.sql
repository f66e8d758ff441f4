avg(error_rate) / nullif(max(short_target_slo), 0) * 100
