-- Compares the tables `recent` and `baseline`.
SELECT service_name, r.means AS now, b.means AS was, r.requests, r.errors,
    [CASE
        WHEN r.means[i] IS NULL OR b.means[i] IS NULL THEN 0
        WHEN b.means[i] = 0 THEN if(r.means[i] > 0, 100, 0)
        ELSE (r.means[i] - b.means[i]) / b.means[i] * 100
    END FOR i IN [1, 2, 3, 4]] AS changes,
    list_max(changes) AS max_change_percent,
    CASE
        WHEN max_change_percent > 100 THEN 'critical'
        WHEN max_change_percent > 50 THEN 'warning'
        ELSE 'minor'
    END AS severity
FROM (SELECT {{period_figures}} FROM recent GROUP BY 1) AS r
JOIN (SELECT {{period_figures}} FROM baseline GROUP BY 1) AS b USING (service_name)
WHERE max_change_percent > 20
