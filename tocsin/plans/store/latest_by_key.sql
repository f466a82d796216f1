SELECT eventid, * EXCLUDE (eventid), count(*) OVER (PARTITION BY eventid) AS writes
FROM (SELECT DISTINCT * FROM index_requests WHERE eventid <> '')
QUALIFY request_seq = max(request_seq) OVER (PARTITION BY eventid)
