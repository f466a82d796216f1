CASE WHEN regexp_full_match("timestamp", '\d{1,15}') THEN epoch_ms(try_cast("timestamp" AS BIGINT))
     WHEN {{time_format}} IS NOT NULL THEN try_cast("timestamp" AS TIMESTAMP)
END
