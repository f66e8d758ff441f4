-- The path of every known value in a series item, and the type of its column.
SELECT * FROM (VALUES
    ('$.transactionId', 'BIGINT'),
    ('$.applicationId', 'BIGINT'),
    ('$.applicationName', 'VARCHAR'),
    ('$.alias', 'VARCHAR'),
    ('$.timestampStr', 'VARCHAR'),
    ('$.key', 'VARCHAR'),
    ('$.timezone', 'VARCHAR'),
    ('$.noDataFound', 'BOOLEAN'),
    ('$.index', 'VARCHAR'),
    ('$.sre_product', 'VARCHAR'),
    ('$.sumResponseTime', 'DOUBLE'),
    ('$.avgResponseTime', 'DOUBLE'),
    ('$.totalCount', 'DOUBLE'),
    ('$.successCount', 'DOUBLE'),
    ('$.errorCount', 'DOUBLE'),
    ('$.successRate', 'DOUBLE'),
    ('$.errorRate', 'DOUBLE'),
    ('$.totalDataPoints', 'DOUBLE'),
    ('$.shortTargetSLO', 'DOUBLE'),
    ('$.eBAllocatedPercent', 'DOUBLE'),
    ('$.eBAllocatedCount', 'INTEGER'),
    ('$.eBConsumedPercent', 'DOUBLE'),
    ('$.eBConsumedCount', 'INTEGER'),
    ('$.eBActualConsumedPercent', 'DOUBLE'),
    ('$.eBLeftPercent', 'DOUBLE'),
    ('$.eBLeftCount', 'INTEGER'),
    ('$.aspirationalSLO', 'DOUBLE'),
    ('$.aspirationalEBAllocatedPercent', 'DOUBLE'),
    ('$.aspirationalEBAllocatedCount', 'INTEGER'),
    ('$.aspirationalEBConsumedPercent', 'DOUBLE'),
    ('$.aspirationalEBConsumedCount', 'INTEGER'),
    ('$.aspirationalEBActualConsumedPercent', 'DOUBLE'),
    ('$.aspirationalEBLeftPercent', 'DOUBLE'),
    ('$.aspirationalEBLeftCount', 'INTEGER'),
    ('$.responseBreachCount', 'DOUBLE'),
    ('$.responseErrorRate', 'DOUBLE'),
    ('$.responseSuccessRate', 'DOUBLE'),
    ('$.responseSlo', 'DOUBLE'),
    ('$.responseTargetPercent', 'DOUBLE'),
    ('$.responseAllocatedPercent', 'DOUBLE'),
    ('$.responseAllocatedCount', 'INTEGER'),
    ('$.responseConsumedPercent', 'DOUBLE'),
    ('$.responseConsumedCount', 'INTEGER'),
    ('$.responseActualConsumedPercent', 'DOUBLE'),
    ('$.responseLeftPercent', 'DOUBLE'),
    ('$.responseLeftCount', 'INTEGER'),
    ('$.aspirationalResponseSlo', 'DOUBLE'),
    ('$.aspirationalResponseTargetPercent', 'DOUBLE'),
    ('$.aspirationalResponseAllocatedPercent', 'DOUBLE'),
    ('$.aspirationalResponseAllocatedCount', 'INTEGER'),
    ('$.aspirationalResponseConsumedPercent', 'DOUBLE'),
    ('$.aspirationalResponseConsumedCount', 'INTEGER'),
    ('$.aspirationalResponseActualConsumedPercent', 'DOUBLE'),
    ('$.aspirationalResponseLeftPercent', 'DOUBLE'),
    ('$.aspirationalResponseLeftCount', 'INTEGER'),
    ('$.timelinessConsumedPercent', 'DOUBLE'),
    ('$.aspirationalTimelinessConsumedPercent', 'DOUBLE'),
    ('$.timelinessHealth', 'VARCHAR'),
    ('$.responseHealth', 'VARCHAR'),
    ('$.ebHealth', 'VARCHAR'),
    ('$.aspirationalResponseHealth', 'VARCHAR'),
    ('$.aspirationalEBHealth', 'VARCHAR'),
    ('$.timelinessSeverity', 'VARCHAR'),
    ('$.responseSeverity', 'VARCHAR'),
    ('$.ebSeverity', 'VARCHAR'),
    ('$.aspirationalResponseSeverity', 'VARCHAR'),
    ('$.aspirationalEBSeverity', 'VARCHAR'),
    ('$.ebBreached', 'BOOLEAN'),
    ('$.responseBreached', 'BOOLEAN'),
    ('$.ebOrResponseBreached', 'BOOLEAN'),
    ('$.avgPercentiles."25.0"', 'DOUBLE'),
    ('$.avgPercentiles."50.0"', 'DOUBLE'),
    ('$.avgPercentiles."75.0"', 'DOUBLE'),
    ('$.avgPercentiles."80.0"', 'DOUBLE'),
    ('$.avgPercentiles."85.0"', 'DOUBLE'),
    ('$.avgPercentiles."90.0"', 'DOUBLE'),
    ('$.avgPercentiles."95.0"', 'DOUBLE'),
    ('$.avgPercentiles."99.0"', 'DOUBLE')
) AS item_kinds(path, kind)
