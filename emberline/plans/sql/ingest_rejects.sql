SELECT message_id, published_at, reason, payload FROM ({{judged_messages}}) WHERE reason IS NOT NULL
