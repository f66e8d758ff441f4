SELECT service_name,
    list_filter([
        if(error_slo_met, NULL, 'Error rate ' || avg_error_rate::VARCHAR::DECIMAL(38, 2)
            || '% exceeds target ' || error_slo_target::VARCHAR::DECIMAL(38, 2) || '%'),
        if(response_slo_met, NULL, 'Response time ' || avg_response_time::VARCHAR::DECIMAL(38, 3)
            || 's exceeds target ' || response_slo_target::VARCHAR::DECIMAL(38, 3) || 's')
    ], lambda sentence: sentence IS NOT NULL) AS violations,
    NOT error_slo_met AS error_violated,
    NOT response_slo_met AS response_violated,
    avg_error_rate AS error_rate,
    avg_response_time AS response_time,
    total_requests
FROM ({{indicators}})
WHERE NOT overall_slo_met
ORDER BY total_requests DESC, service_name
