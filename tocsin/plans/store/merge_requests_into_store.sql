WITH {{typed_requests}}
SELECT eventid, iyear, country_txt, city, nkill, nwound, summary,
       CASE WHEN eventid IN (SELECT eventid FROM incident_docs) THEN 'replaced' ELSE 'inserted'
       END AS action,
       request_seq
FROM winning_requests
UNION ALL
SELECT eventid, iyear, country_txt, city, nkill, nwound, summary, 'kept', NULL
FROM incident_docs ANTI JOIN winning_requests USING (eventid)
