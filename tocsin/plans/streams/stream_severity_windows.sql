WITH {{messages}}
SELECT date_trunc('hour', CASE WHEN {{time_format}} = 'iso' THEN try_cast("timestamp" AS TIMESTAMP)
                               ELSE timezone('UTC', broker_ts) END) AS window_start,
       severity_level, count(*) AS messages, coalesce(sum(casualties), 0)::BIGINT AS casualties
FROM messages
GROUP BY ALL
