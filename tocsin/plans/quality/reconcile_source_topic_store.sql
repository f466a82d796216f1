WITH {{messages}},
exported AS (SELECT eventid, count(*) AS source_rows FROM csv_rows GROUP BY eventid),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY eventid) AS sent
    FROM messages
    QUALIFY msg_seq = max(msg_seq) OVER (PARTITION BY eventid)
),
ids AS (
    SELECT eventid FROM exported UNION SELECT eventid FROM latest
    UNION SELECT eventid FROM incident_docs
)
SELECT ids.eventid, coalesce(source_rows, 0) AS source_rows, coalesce(sent, 0) AS messages,
       d.eventid IS NOT NULL AS in_store,
       CASE WHEN sent IS NULL AND NOT in_store THEN 'not_published'
            WHEN NOT in_store THEN 'not_stored'
            WHEN sent IS NULL THEN 'not_in_topic'
            WHEN (m.iyear, m.imonth, m.iday, m.country_txt, m.region_txt, m.attacktype1_txt,
                  m.nkill, m.nwound) IS DISTINCT FROM
                 (d.iyear, d.imonth, d.iday, d.country_txt, d.region_txt, d.attacktype1_txt,
                  d.nkill, d.nwound) THEN 'stale'
            ELSE 'in_sync' END AS status
FROM ids
LEFT JOIN exported e ON e.eventid = ids.eventid
LEFT JOIN latest m ON m.eventid = ids.eventid
LEFT JOIN incident_docs d ON d.eventid = ids.eventid
WHERE ids.eventid <> ''
