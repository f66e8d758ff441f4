SELECT response_id, record_index, message_key,
    if(json_type(record, '$.transactionName') = 'VARCHAR', record ->> '$.transactionName', NULL)
        AS transaction_name,
    if(json_type(record, '$.transactionSeries') = 'ARRAY',
        json_array_length(record, '$.transactionSeries'), NULL)::INTEGER AS series_items,
    payload
FROM ({{response_records}})
