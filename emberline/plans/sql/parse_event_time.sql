SELECT published_at, message_id, item_index, application_id, transaction_name,
    timestamp, timestamp_str
FROM ({{message_rows}})
