SELECT * EXCLUDE (export_id, hit_index, log_kind, error_codes, error_details, reason)
FROM ({{judged_hits}})
WHERE reason IS NULL AND log_kind = 'service'
