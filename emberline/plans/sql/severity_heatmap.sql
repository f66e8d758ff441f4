SELECT service_name,
    len([1 FOR colours IN seen IF '#FD346E' IN colours])::INTEGER AS red_count,
    len([1 FOR colours IN seen IF '#07AE86' IN colours])::INTEGER AS green_count,
    newest[3] AS response_severity, newest[2] AS eb_severity, newest[4] AS timeliness_severity,
    avg_burn_rate
FROM (
    SELECT transaction_name AS service_name,
        [list(response_severity), list(eb_severity), list(timeliness_severity),
            list(aspirational_response_severity), list(aspirational_eb_severity)] AS seen,
        max((timestamp, eb_severity, response_severity, timeliness_severity)) AS newest,
        coalesce({{burn}}, 0) AS avg_burn_rate
    FROM transaction_metrics
    GROUP BY transaction_name
)
ORDER BY printf('%.10e', avg_burn_rate)::DOUBLE DESC, service_name
