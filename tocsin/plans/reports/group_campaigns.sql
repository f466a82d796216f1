WITH dated AS (
    SELECT eventid, gname, {{day}} AS day, {{toll}} AS toll
    FROM incident_docs
    WHERE lower(trim(gname, ' ')) NOT IN ('', 'unknown')
),
paused AS (
    SELECT *, day - lag(day) OVER (PARTITION BY gname ORDER BY day, eventid) AS pause
    FROM dated
    WHERE day IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 90) OVER (PARTITION BY gname ORDER BY day) AS number
    FROM paused
)
SELECT gname, number::INT AS campaign_no, min(day) AS start_date, max(day) AS end_date,
       count(*) AS incidents, sum(toll)::BIGINT AS casualties
FROM numbered
GROUP BY gname, number
