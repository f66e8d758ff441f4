WITH items AS ({{message_rows}})
SELECT count(*) AS messages_read,
    count(reason) AS malformed_messages,
    count(*) - count(reason) - (SELECT count(DISTINCT message_id) FROM items) AS empty_messages,
    (SELECT count(DISTINCT message_id) FROM items) AS loaded_messages,
    (SELECT count(*) FROM items) AS series_items,
    (SELECT count(*) FROM items WHERE timestamp = TIMESTAMP '1970-01-01') AS epoch_zero_items,
    (SELECT count(*) FROM items WHERE transaction_name = '') AS unnamed_items
FROM ({{judged_messages}})
