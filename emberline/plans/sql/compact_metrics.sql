WITH judged AS (
    SELECT transaction_name, total_count, error_count,
        timestamp = TIMESTAMP '1970-01-01' AS undated,
        1 = row_number() OVER (hour ORDER BY ingestion_time DESC, total_count DESC, error_count DESC)
            AS wins,
        count(DISTINCT (total_count, error_count)) OVER hour > 1 AS conflicts
    FROM transaction_metrics
    WINDOW hour AS (PARTITION BY application_id, transaction_name, timestamp)
)
SELECT transaction_name AS service_name,
    count(*) AS rows_before,
    count(*) FILTER (wins OR undated) AS rows_after,
    trunc(sum(total_count))::BIGINT AS requests_before,
    trunc(sum(total_count) FILTER (wins OR undated))::BIGINT AS requests_after,
    trunc(sum(error_count))::BIGINT AS errors_before,
    trunc(sum(error_count) FILTER (wins OR undated))::BIGINT AS errors_after,
    count(*) FILTER (wins AND conflicts AND NOT undated) AS conflicting_hours
FROM judged
GROUP BY transaction_name
