SELECT strftime(timestamp, '%Y%m')::INTEGER AS year_month,
    count(*) - count(message_id) AS rows_before,
    count(message_id) AS rows_added,
    count(*) AS rows_after,
    count(DISTINCT transaction_name) AS services,
    trunc(sum(total_count))::BIGINT AS total_requests,
    trunc(sum(error_count))::BIGINT AS total_errors,
    min(timestamp) AS first_time, max(timestamp) AS last_time
FROM (SELECT * FROM transaction_metrics UNION ALL BY NAME ({{message_rows}}))
GROUP BY 1
