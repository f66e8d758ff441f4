SELECT response_id, record_index, message_key, payload FROM ({{response_records}})
