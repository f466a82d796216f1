WITH {{messages}},
versions AS (
    SELECT eventid, iyear, imonth, iday, country_txt, region_txt, provstate, city, attacktype1_txt,
           targtype1_txt, gname, weaptype1_txt, nkill, nwound, location.lat AS lat,
           location.lon AS lon, summary, success, suicide, extended
    FROM incident_docs
    UNION ALL BY NAME
    SELECT eventid, iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill, nwound,
           msg_seq AS last_msg_seq
    FROM messages
    WHERE eventid <> ''
)
SELECT *, true AS unchanged FROM versions
QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY last_msg_seq DESC NULLS LAST) = 1
