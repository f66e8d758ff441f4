SELECT response_id, envelope, len(records) AS records_found,
    coalesce(list_sum([json_array_length(record, '$.transactionSeries') FOR record IN records]), 0)
        ::BIGINT AS series_items
FROM ({{opened_responses}})
