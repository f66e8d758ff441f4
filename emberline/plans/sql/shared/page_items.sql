-- Every element of the daily pages that are JSON arrays.
SELECT page_id, application_id, fetched_at,
    (generate_subscripts(items, 1) - 1)::INTEGER AS record_index, unnest(items) AS item
FROM (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body::JSON END, '$[*]') AS items
    FROM daily_pages
)
