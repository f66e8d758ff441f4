WITH RECURSIVE bad AS (
    SELECT *, count(*) OVER (PARTITION BY application_id, name) AS bad_hours
    FROM (
        SELECT DISTINCT application_id, transaction_name AS name,
            date_trunc('hour', timestamp) AS hour
        FROM transaction_metrics
        WHERE eb_breached AND application_id <> 0 AND timestamp <> TIMESTAMP '1970-01-01'
    )
),
links AS (
    SELECT application_id, a.name, b.name AS other
    FROM bad AS a JOIN bad AS b USING (application_id, hour)
    WHERE a.name <> b.name
    GROUP BY application_id, a.name, b.name, a.bad_hours, b.bad_hours
    HAVING count(*) >= 3 AND 4 * count(*) >= a.bad_hours + b.bad_hours - count(*)
),
reachable AS (
    SELECT application_id, name, other FROM links
    UNION
    SELECT r.application_id, r.name, l.other
    FROM reachable AS r JOIN links AS l ON l.application_id = r.application_id AND l.name = r.other
)
SELECT application_id, name AS service_name, group_name, group_size, direct_links
FROM (
    SELECT application_id, name, min(other) AS group_name, count(*) AS group_size
    FROM reachable
    GROUP BY application_id, name
)
JOIN (SELECT application_id, name, count(*) AS direct_links FROM links GROUP BY 1, 2)
    USING (application_id, name)
