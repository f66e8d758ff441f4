-- Each service with enough rows, and the list of risk rules that it fires.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_name
        ORDER BY timestamp, ingestion_time, error_rate, avg_response_time,
            short_target_slo, response_slo, total_count
    ) AS place
    FROM transaction_metrics
),
trends AS (
    SELECT transaction_name AS service_name,
        arg_max(n.error_rate, place) AS error_rate,
        arg_max(avg_response_time, place) AS response_time,
        trunc(arg_max(total_count, place))::BIGINT AS total_requests,
        arg_max(short_target_slo, place) AS error_rate_target,
        arg_max(response_slo, place) AS response_time_target,
        regr_slope(n.error_rate, place) AS error_rate_slope,
        regr_slope(avg_response_time, place) AS response_time_slope,
        stddev_samp(n.error_rate) AS deviation
    FROM numbered AS n
    GROUP BY transaction_name
    HAVING count(*) >= 3
),
worded AS (
    SELECT *,
        round(error_rate_slope, 9)::VARCHAR::DECIMAL(38, 3) AS error_slope_text,
        round(response_time_slope, 9)::VARCHAR::DECIMAL(38, 3) AS latency_slope_text,
        round(deviation, 9)::VARCHAR::DECIMAL(38, 2) AS deviation_text,
        'Error rate ' || round(error_rate, 9)::VARCHAR::DECIMAL(38, 2) || '%' AS error_text,
        'Latency ' || round(response_time, 9)::VARCHAR::DECIMAL(38, 3) || 's' AS latency_text,
        round(error_rate_target, 9)::VARCHAR::DECIMAL(38, 2) || '%' AS error_target_text,
        round(response_time_target, 9)::VARCHAR::DECIMAL(38, 3) || 's' AS latency_target_text
    FROM trends
)
SELECT service_name, error_rate, response_time, total_requests, error_rate_target,
    response_time_target, error_rate_slope, response_time_slope,
    list_filter([
        ('error_trend', 30, error_rate_slope, 0.1::DOUBLE, NULL,
            'Error rate is trending up (slope ' || error_slope_text || ')'),
        ('latency_trend', 20, response_time_slope, 0.001, NULL,
            'Latency is trending up (slope ' || latency_slope_text || ')'),
        ('error_near_target', 25, error_rate, 0.7 * error_rate_target, error_rate_target,
            error_text || ' is above 70% of its target ' || error_target_text),
        ('latency_near_target', 25, response_time, 0.7 * response_time_target, response_time_target,
            latency_text || ' is above 70% of its target ' || latency_target_text),
        ('error_volatility', 15, deviation, 5, NULL,
            'Error rate is volatile (deviation ' || deviation_text || ')'),
        ('error_violation', 40, error_rate, error_rate_target, error_rate_target,
            error_text || ' exceeds its target ' || error_target_text),
        ('latency_violation', 40, response_time, response_time_target, response_time_target,
            latency_text || ' exceeds its target ' || latency_target_text)
    ], lambda rule: rule[3] > rule[4]) AS fired
FROM worded
