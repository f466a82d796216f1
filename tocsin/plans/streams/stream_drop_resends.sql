SELECT msg_seq, timezone('UTC', broker_ts) AS broker_ts, decode(value) AS payload
FROM (
    SELECT *, lag(broker_ts) OVER (PARTITION BY value ORDER BY broker_ts, msg_seq) AS copy_before
    FROM topic_messages
)
WHERE value IS NULL OR copy_before IS NULL OR broker_ts > copy_before + INTERVAL 15 MINUTES
