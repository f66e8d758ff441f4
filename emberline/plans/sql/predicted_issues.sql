SELECT * FROM ({{risks}}) WHERE risk_score >= 50
ORDER BY risk_score DESC, service_name
