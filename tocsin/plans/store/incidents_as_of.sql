WITH {{messages}}
SELECT eventid, iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill, nwound,
       msg_seq
FROM messages
WHERE eventid <> '' AND broker_ts < TIMESTAMPTZ '2024-03-02 00:00:00+00'
QUALIFY msg_seq = max(msg_seq) OVER (PARTITION BY eventid)
