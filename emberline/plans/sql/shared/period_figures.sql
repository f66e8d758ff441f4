transaction_name AS service_name,
[avg(error_rate), avg(avg_response_time), avg(percentile_95), avg(percentile_99)] AS means,
coalesce(trunc(sum(total_count)), 0)::BIGINT AS requests,
coalesce(trunc(sum(error_count)), 0)::BIGINT AS errors
