WITH {{messages}}
SELECT msg_seq, eventid, casualties, severity_level
FROM messages
WHERE broker_ts >= TIMESTAMPTZ '2024-03-01 12:00:00+00'
