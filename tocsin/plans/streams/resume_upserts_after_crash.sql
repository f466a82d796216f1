WITH {{messages}},
versions AS (
    SELECT eventid, iyear, country_txt, city, nkill, nwound, NULL::BIGINT AS last_msg_seq
    FROM incident_docs
    UNION ALL
    SELECT eventid, iyear, country_txt, NULL, nkill, nwound, msg_seq
    FROM messages
    WHERE eventid <> ''
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY last_msg_seq DESC NULLS LAST) = 1
