WITH {{messages}}
SELECT msg_seq, m.eventid, d.eventid IS NOT NULL AS in_store, city, gname,
       m.toll - d.toll AS casualty_change
FROM messages m
LEFT JOIN (SELECT *, {{toll}} AS toll FROM incident_docs) d ON d.eventid = m.eventid
WHERE m.eventid <> ''
