SELECT DISTINCT transaction_name AS service_name FROM transaction_metrics
