WITH calendar AS (
    SELECT now, date_trunc('month', now) AS month_start,
        (date_diff('hour', month_start, now) + 1) / (24 * day(last_day(now))) AS share_passed
    FROM (SELECT {{latest}} AS now)
),
month AS (
    SELECT transaction_name AS service_name,
        trunc(sum(total_count))::BIGINT AS month_requests,
        trunc(sum(error_count))::BIGINT AS month_errors,
        (100 - max(short_target_slo)) / 100 * month_requests / (SELECT share_passed FROM calendar)
            AS error_budget,
        trunc(sum(if(timestamp > {{latest}} - INTERVAL 24 HOUR, error_count, 0)))::BIGINT
            AS errors_last_day
    FROM transaction_metrics
    WHERE timestamp >= (SELECT month_start FROM calendar)
    GROUP BY transaction_name
    HAVING month_requests > 0 AND max(short_target_slo) > 0 AND max(short_target_slo) < 100
)
SELECT *,
    if(month_errors >= error_budget, 0, (error_budget - month_errors) / nullif(errors_last_day, 0))
        AS days_left
FROM month
