SELECT * EXCLUDE (published_at, message_id, item_index) FROM ({{message_rows}})
