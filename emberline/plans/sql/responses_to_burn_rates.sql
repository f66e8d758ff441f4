WITH series_messages AS MATERIALIZED (
    SELECT row_number() OVER () AS message_id, fetched_at AS published_at, payload
    FROM ({{response_records}})
)
SELECT transaction_name AS service_name, count(*) AS hourly_rows, {{burn_figures}}
FROM ({{message_rows}})
GROUP BY transaction_name
HAVING avg_burn_rate > 0
ORDER BY printf('%.10e', avg_burn_rate)::DOUBLE DESC, service_name
