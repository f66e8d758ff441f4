SELECT message_id, published_at,
    if(reason IS NULL, coalesce(message ->> '$.transactionName', ''), NULL) AS transaction_name,
    if(reason IS NULL, coalesce(json_array_length(message, '$.transactionSeries'), 0), NULL)::INTEGER
        AS series_items,
    reason
FROM ({{judged_messages}})
