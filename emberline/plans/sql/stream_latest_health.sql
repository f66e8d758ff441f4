SELECT application_id, transaction_name AS service_name, timestamp AS last_update, error_rate,
    eb_health, response_health, timeliness_health,
    aspirational_eb_health, aspirational_response_health,
    lag(timestamp) OVER series AS previous_time,
    lag(eb_health) OVER series AS previous_eb_health
FROM ({{current_message_rows}})
WINDOW series AS (PARTITION BY application_id, transaction_name ORDER BY timestamp)
QUALIFY lead(timestamp) OVER series IS NULL
