WITH {{messages}}
SELECT eventid, iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill, nwound,
       {{instant}} AS "timestamp", casualties, severity_level
FROM messages
WHERE eventid <> ''
QUALIFY msg_seq = max(msg_seq) OVER (PARTITION BY eventid)
