SELECT response_id, envelope, record_index, payload FROM ({{response_records}})
