-- Every record of the saved responses, with the key of its message.
SELECT *,
    nullif(CASE
        WHEN json_exists(record, '$.timestamp') THEN record ->> '$.timestamp'
        ELSE record ->> '$.time'
    END, '') AS message_key,
    coalesce(record::VARCHAR, 'null') AS payload
FROM (
    SELECT response_id, fetched_at, envelope,
        (generate_subscripts(records, 1) - 1)::INTEGER AS record_index,
        unnest(records) AS record
    FROM ({{opened_responses}})
)
