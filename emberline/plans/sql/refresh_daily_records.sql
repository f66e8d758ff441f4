SELECT * EXCLUDE (application_id, fetched_at)
FROM ({{page_records}})
WHERE record_key IS NOT NULL AND service_name IS NOT NULL AND total_count IS NOT NULL
    AND error_rate IS NOT NULL AND burn_rate IS NOT NULL
