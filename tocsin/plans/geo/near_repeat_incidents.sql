WITH {{located}},
dated AS (SELECT eventid, day, lat, lon FROM located WHERE day IS NOT NULL),
earlier AS (
    SELECT a.eventid, count(*) AS forerunners, min(gap) AS days_since_last
    FROM (SELECT *, unnest(range(1, 15))::INT AS gap FROM dated) a
    JOIN dated b ON b.day = a.day - gap
    WHERE {{distance_a_to_b}} <= 5
    GROUP BY a.eventid
)
SELECT eventid, day AS incident_date, coalesce(forerunners, 0) AS forerunners, days_since_last
FROM dated LEFT JOIN earlier USING (eventid)
