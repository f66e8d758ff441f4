SELECT * FROM transaction_metrics WHERE timestamp >= {{latest}} - INTERVAL 7 DAY
