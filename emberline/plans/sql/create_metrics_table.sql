SELECT strftime(timestamp, '%Y%m')::INTEGER AS year_month, count(*) AS hourly_rows
FROM transaction_metrics
GROUP BY 1
