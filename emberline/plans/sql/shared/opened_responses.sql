-- Every saved response with its envelope and the list of its records.
SELECT response_id, fetched_at,
    CASE
        WHEN document IS NULL THEN 'unreadable'
        WHEN json_type(document) = 'ARRAY' THEN 'array'
        WHEN json_exists(document, '$.data') THEN 'data'
        WHEN json_exists(document, '$.records') THEN 'records'
        WHEN json_exists(document, '$.series') THEN 'series'
        WHEN len(json_keys(document)) > 0 THEN 'single'
        ELSE 'empty'
    END AS envelope,
    CASE envelope
        WHEN 'array' THEN json_extract(document, '$[*]')
        WHEN 'data' THEN json_extract(document, '$.data[*]')
        WHEN 'records' THEN json_extract(document, '$.records[*]')
        WHEN 'series' THEN json_extract(document, '$.series[*]')
        WHEN 'single' THEN [document]
        ELSE []
    END AS records
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM api_responses)
