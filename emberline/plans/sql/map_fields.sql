SELECT COLUMNS(lambda name: name NOT LIKE 'percentile%')
FROM (SELECT * EXCLUDE (transaction_name, timestamp) FROM ({{message_rows}}))
