{{burn}} AS avg_burn_rate,
avg(eb_actual_consumed_percent) AS avg_eb_consumed,
avg(eb_left_percent) AS avg_eb_left,
avg(error_rate) AS avg_error_rate,
last(eb_health ORDER BY timestamp, eb_health) AS eb_health
