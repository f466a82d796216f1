CASE WHEN regexp_full_match("timestamp", '\d{1,15}') THEN 'epoch_millis'
     WHEN try_cast("timestamp" AS TIMESTAMP) IS NULL OR "timestamp"[12:13] = '24' THEN NULL
     WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d') THEN 'date'
     WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN 'datetime'
     WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?') THEN 'iso'
END
