-- The current version of every dated hour in the messages.
SELECT *
FROM ({{message_rows}})
WHERE timestamp <> TIMESTAMP '1970-01-01'
QUALIFY row_number() OVER (
    PARTITION BY application_id, transaction_name, timestamp
    ORDER BY published_at DESC, message_id DESC, item_index DESC
) = 1
