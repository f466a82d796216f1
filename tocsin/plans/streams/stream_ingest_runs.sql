WITH paused AS (
    SELECT *, epoch_us(broker_ts) - lag(epoch_us(broker_ts))
                  OVER (PARTITION BY topic_partition ORDER BY broker_ts, msg_seq) AS pause
    FROM topic_messages
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 900000000)
                  OVER (PARTITION BY topic_partition ORDER BY broker_ts, msg_seq) AS run
    FROM paused
)
SELECT topic_partition, timezone('UTC', min(broker_ts)) AS run_start,
       timezone('UTC', max(broker_ts)) AS run_end, count(*) AS messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
       count(*) / (nullif(epoch_us(run_end) - epoch_us(run_start), 0) / 1e6) AS per_second
FROM numbered
GROUP BY topic_partition, run
