WITH {{messages}}
SELECT msg_seq, topic_partition, topic_offset, eventid, casualties, severity_level,
       CASE WHEN broker_ts < TIMESTAMPTZ '2024-03-02 00:00:00+00' THEN 1 ELSE 2 END AS run_no
FROM messages
