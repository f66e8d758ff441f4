WITH stored AS (
    SELECT *
    FROM transaction_metrics
    WHERE timestamp <> TIMESTAMP '1970-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY application_id, transaction_name, timestamp
        ORDER BY ingestion_time DESC, total_count DESC, error_count DESC, avg_response_time DESC
    )
),
incoming AS ({{current_message_rows}})
SELECT application_id, transaction_name, timestamp,
    coalesce(incoming.total_count, stored.total_count) AS total_count,
    coalesce(incoming.error_count, stored.error_count) AS error_count,
    coalesce(incoming.avg_response_time, stored.avg_response_time) AS avg_response_time,
    message_id,
    CASE
        WHEN message_id IS NULL THEN 'kept'
        WHEN ingestion_time IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS merge_action
FROM stored FULL JOIN incoming USING (application_id, transaction_name, timestamp)
