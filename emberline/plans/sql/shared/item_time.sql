CASE
    WHEN regexp_full_match(item ->> '$.timestampStr', '[0-9]+')
        AND try_cast(item ->> '$.timestampStr' AS BIGINT) < 253402300800000
    THEN epoch_ms(try_cast(item ->> '$.timestampStr' AS BIGINT))
END
