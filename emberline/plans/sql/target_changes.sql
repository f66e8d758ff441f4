WITH targets AS (
    UNPIVOT (SELECT * FROM transaction_metrics WHERE timestamp <> '1970-01-01')
    ON short_target_slo, aspirational_slo, response_slo, aspirational_response_slo,
        response_target_percent, aspirational_response_target_percent
    INTO NAME target_name VALUE target
),
in_force AS (
    SELECT application_id, transaction_name AS service_name, target_name, timestamp AS changed_at,
        last(target ORDER BY ingestion_time, target) AS new_value
    FROM targets
    WHERE target <> 0
    GROUP BY ALL
)
SELECT application_id, service_name, target_name, changed_at,
    lag(changed_at) OVER in_order AS previous_time, lag(new_value) OVER in_order AS old_value,
    new_value
FROM in_force
WINDOW in_order AS (PARTITION BY application_id, service_name, target_name ORDER BY changed_at)
QUALIFY old_value <> new_value
