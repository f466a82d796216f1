WITH {{messages}},
compared AS (
    SELECT msg_seq, eventid,
           lag(severity_level) OVER (PARTITION BY eventid ORDER BY msg_seq) AS old_level,
           severity_level AS new_level, casualties
    FROM messages
    WHERE eventid <> '' AND casualties IS NOT NULL
)
SELECT * FROM compared
WHERE list_position(['Low', 'Medium', 'High', 'Critical'], new_level)
    > list_position(['Low', 'Medium', 'High', 'Critical'], old_level)
