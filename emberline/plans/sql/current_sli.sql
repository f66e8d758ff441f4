SELECT * FROM ({{indicators}})
ORDER BY total_requests DESC, service_name
