SELECT export_id, hit_index, log_kind, id, reason FROM ({{judged_hits}}) WHERE reason IS NOT NULL
UNION ALL
SELECT export_id, -1, log_kind, NULL, 'unreadable_export'
FROM search_exports
WHERE json_type(CASE WHEN json_valid(body) THEN body::JSON END, '$.hits.hits')
    IS DISTINCT FROM 'ARRAY'
