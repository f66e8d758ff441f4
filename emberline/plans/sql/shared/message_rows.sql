-- Every series item of the well-formed messages, as a row of the hourly table.
SELECT published_at, message_id, item_index, transaction_name,
    coalesce((item ->> '$.transactionId')::BIGINT, 0) AS transaction_id,
    coalesce((item ->> '$.applicationId')::BIGINT, 0) AS application_id,
    coalesce(item ->> '$.applicationName', '') AS application_name,
    coalesce(item ->> '$.alias', '') AS alias,
    coalesce({{item_time}}, TIMESTAMP '1970-01-01') AS timestamp,
    coalesce(item ->> '$.timestampStr', '0') AS timestamp_str,
    coalesce(item ->> '$.key', '') AS key,
    coalesce(item ->> '$.timezone', '') AS timezone,
    coalesce((item ->> '$.noDataFound')::BOOLEAN, false) AS no_data_found,
    coalesce(item ->> '$.index', '') AS index_type,
    coalesce(item ->> '$.sre_product', '') AS sre_product,
    coalesce((item ->> '$.sumResponseTime')::DOUBLE, 0) AS sum_response_time,
    coalesce((item ->> '$.avgResponseTime')::DOUBLE, 0) AS avg_response_time,
    coalesce((item ->> '$.totalCount')::DOUBLE, 0) AS total_count,
    coalesce((item ->> '$.successCount')::DOUBLE, 0) AS success_count,
    coalesce((item ->> '$.errorCount')::DOUBLE, 0) AS error_count,
    coalesce((item ->> '$.successRate')::DOUBLE, 0) AS success_rate,
    coalesce((item ->> '$.errorRate')::DOUBLE, 0) AS error_rate,
    coalesce((item ->> '$.totalDataPoints')::DOUBLE, 0) AS total_data_points,
    coalesce((item ->> '$.shortTargetSLO')::DOUBLE, 0) AS short_target_slo,
    coalesce((item ->> '$.eBAllocatedPercent')::DOUBLE, 0) AS eb_allocated_percent,
    coalesce((item ->> '$.eBAllocatedCount')::INTEGER, 0) AS eb_allocated_count,
    coalesce((item ->> '$.eBConsumedPercent')::DOUBLE, 0) AS eb_consumed_percent,
    coalesce((item ->> '$.eBConsumedCount')::INTEGER, 0) AS eb_consumed_count,
    coalesce((item ->> '$.eBActualConsumedPercent')::DOUBLE, 0) AS eb_actual_consumed_percent,
    coalesce((item ->> '$.eBLeftPercent')::DOUBLE, 0) AS eb_left_percent,
    coalesce((item ->> '$.eBLeftCount')::INTEGER, 0) AS eb_left_count,
    coalesce((item ->> '$.aspirationalSLO')::DOUBLE, 0) AS aspirational_slo,
    coalesce((item ->> '$.aspirationalEBAllocatedPercent')::DOUBLE, 0) AS aspirational_eb_allocated_percent,
    coalesce((item ->> '$.aspirationalEBAllocatedCount')::INTEGER, 0) AS aspirational_eb_allocated_count,
    coalesce((item ->> '$.aspirationalEBConsumedPercent')::DOUBLE, 0) AS aspirational_eb_consumed_percent,
    coalesce((item ->> '$.aspirationalEBConsumedCount')::INTEGER, 0) AS aspirational_eb_consumed_count,
    coalesce((item ->> '$.aspirationalEBActualConsumedPercent')::DOUBLE, 0) AS aspirational_eb_actual_consumed_percent,
    coalesce((item ->> '$.aspirationalEBLeftPercent')::DOUBLE, 0) AS aspirational_eb_left_percent,
    coalesce((item ->> '$.aspirationalEBLeftCount')::INTEGER, 0) AS aspirational_eb_left_count,
    coalesce((item ->> '$.responseBreachCount')::DOUBLE, 0) AS response_breach_count,
    coalesce((item ->> '$.responseErrorRate')::DOUBLE, 0) AS response_error_rate,
    coalesce((item ->> '$.responseSuccessRate')::DOUBLE, 0) AS response_success_rate,
    coalesce((item ->> '$.responseSlo')::DOUBLE, 0) AS response_slo,
    coalesce((item ->> '$.responseTargetPercent')::DOUBLE, 0) AS response_target_percent,
    coalesce((item ->> '$.responseAllocatedPercent')::DOUBLE, 0) AS response_allocated_percent,
    coalesce((item ->> '$.responseAllocatedCount')::INTEGER, 0) AS response_allocated_count,
    coalesce((item ->> '$.responseConsumedPercent')::DOUBLE, 0) AS response_consumed_percent,
    coalesce((item ->> '$.responseConsumedCount')::INTEGER, 0) AS response_consumed_count,
    coalesce((item ->> '$.responseActualConsumedPercent')::DOUBLE, 0) AS response_actual_consumed_percent,
    coalesce((item ->> '$.responseLeftPercent')::DOUBLE, 0) AS response_left_percent,
    coalesce((item ->> '$.responseLeftCount')::INTEGER, 0) AS response_left_count,
    coalesce((item ->> '$.aspirationalResponseSlo')::DOUBLE, 0) AS aspirational_response_slo,
    coalesce((item ->> '$.aspirationalResponseTargetPercent')::DOUBLE, 0) AS aspirational_response_target_percent,
    coalesce((item ->> '$.aspirationalResponseAllocatedPercent')::DOUBLE, 0) AS aspirational_response_allocated_percent,
    coalesce((item ->> '$.aspirationalResponseAllocatedCount')::INTEGER, 0) AS aspirational_response_allocated_count,
    coalesce((item ->> '$.aspirationalResponseConsumedPercent')::DOUBLE, 0) AS aspirational_response_consumed_percent,
    coalesce((item ->> '$.aspirationalResponseConsumedCount')::INTEGER, 0) AS aspirational_response_consumed_count,
    coalesce((item ->> '$.aspirationalResponseActualConsumedPercent')::DOUBLE, 0) AS aspirational_response_actual_consumed_percent,
    coalesce((item ->> '$.aspirationalResponseLeftPercent')::DOUBLE, 0) AS aspirational_response_left_percent,
    coalesce((item ->> '$.aspirationalResponseLeftCount')::INTEGER, 0) AS aspirational_response_left_count,
    coalesce((item ->> '$.timelinessConsumedPercent')::DOUBLE, 0) AS timeliness_consumed_percent,
    coalesce((item ->> '$.aspirationalTimelinessConsumedPercent')::DOUBLE, 0) AS aspirational_timeliness_consumed_percent,
    coalesce(item ->> '$.timelinessHealth', '') AS timeliness_health,
    coalesce(item ->> '$.responseHealth', '') AS response_health,
    coalesce(item ->> '$.ebHealth', '') AS eb_health,
    coalesce(item ->> '$.aspirationalResponseHealth', '') AS aspirational_response_health,
    coalesce(item ->> '$.aspirationalEBHealth', '') AS aspirational_eb_health,
    coalesce(item ->> '$.timelinessSeverity', '') AS timeliness_severity,
    coalesce(item ->> '$.responseSeverity', '') AS response_severity,
    coalesce(item ->> '$.ebSeverity', '') AS eb_severity,
    coalesce(item ->> '$.aspirationalResponseSeverity', '') AS aspirational_response_severity,
    coalesce(item ->> '$.aspirationalEBSeverity', '') AS aspirational_eb_severity,
    coalesce((item ->> '$.ebBreached')::BOOLEAN, false) AS eb_breached,
    coalesce((item ->> '$.responseBreached')::BOOLEAN, false) AS response_breached,
    coalesce((item ->> '$.ebOrResponseBreached')::BOOLEAN, false) AS eb_or_response_breached,
    coalesce((item ->> '$.avgPercentiles."25.0"')::DOUBLE, 0) AS percentile_25,
    coalesce((item ->> '$.avgPercentiles."50.0"')::DOUBLE, 0) AS percentile_50,
    coalesce((item ->> '$.avgPercentiles."75.0"')::DOUBLE, 0) AS percentile_75,
    coalesce((item ->> '$.avgPercentiles."80.0"')::DOUBLE, 0) AS percentile_80,
    coalesce((item ->> '$.avgPercentiles."85.0"')::DOUBLE, 0) AS percentile_85,
    coalesce((item ->> '$.avgPercentiles."90.0"')::DOUBLE, 0) AS percentile_90,
    coalesce((item ->> '$.avgPercentiles."95.0"')::DOUBLE, 0) AS percentile_95,
    coalesce((item ->> '$.avgPercentiles."99.0"')::DOUBLE, 0) AS percentile_99
FROM ({{message_items}})
