SELECT published_at, message_id, item_index, application_id, transaction_name, timestamp,
    COLUMNS('^percentile_')
FROM ({{message_rows}})
