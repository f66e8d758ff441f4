WITH items AS ({{message_items}}),
known AS (SELECT DISTINCT split_part(path, '.', 2) AS json_key FROM ({{item_kinds}})),
seen AS (
    SELECT json_key, json_type(item, '/' || json_key) AS type
    FROM (SELECT item, unnest(json_keys(item)) AS json_key FROM items)
)
SELECT json_key, bool_or(known.json_key IS NOT NULL) AS is_known,
    count(*) FILTER (type <> 'NULL') AS filled_items,
    count(*) FILTER (type = 'NULL') AS null_items,
    (SELECT count(*) FROM items) - count(type) AS missing_items
FROM known FULL JOIN seen USING (json_key)
GROUP BY json_key
