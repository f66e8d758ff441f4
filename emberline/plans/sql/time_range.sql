SELECT min(timestamp) AS min_time, max(timestamp) AS max_time FROM transaction_metrics
