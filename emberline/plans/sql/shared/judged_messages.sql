-- Every message, with the reason to reject it if it is malformed.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS message FROM series_messages
),
items AS (
    SELECT message_id, unnest(json_extract(message, '$.transactionSeries[*]')) AS item FROM parsed
),
known AS (SELECT list({'path': path, 'kind': kind}) AS fields FROM ({{item_kinds}})),
found AS (
    SELECT message_id, json_type(item) AS item_type, field.kind, json_type(item, field.path) AS type
    FROM (SELECT message_id, item, unnest((SELECT fields FROM known)) AS field FROM items)
),
flaws AS (
    SELECT message_id,
        bool_or(item_type IS DISTINCT FROM 'OBJECT') AS has_bad_item,
        bool_or(type <> 'NULL' AND CASE
            WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN type <> kind
            ELSE type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        END) AS has_bad_value
    FROM found
    GROUP BY message_id
)
SELECT message_id, published_at, payload, message,
    CASE
        WHEN message IS NULL THEN 'not_json'
        WHEN json_type(message) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(message, '$.transactionSeries') NOT IN ('ARRAY', 'NULL') OR has_bad_item
            THEN 'bad_series'
        WHEN json_type(message, '$.transactionName') NOT IN ('VARCHAR', 'NULL') OR has_bad_value
            THEN 'bad_value'
    END AS reason
FROM parsed LEFT JOIN flaws USING (message_id)
