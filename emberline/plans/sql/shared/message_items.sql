-- Every series item of the well-formed messages, as JSON.
SELECT published_at, message_id,
    coalesce(message ->> '$.transactionName', '') AS transaction_name,
    (generate_subscripts(series, 1) - 1)::INTEGER AS item_index,
    unnest(series) AS item
FROM (
    SELECT *, json_extract(message, '$.transactionSeries[*]') AS series
    FROM ({{judged_messages}})
    WHERE reason IS NULL
)
