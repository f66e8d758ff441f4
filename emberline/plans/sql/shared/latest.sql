(SELECT max(timestamp) FROM transaction_metrics)
