WITH RECURSIVE {{located}},
links AS (
    SELECT a.eventid, b.eventid AS other
    FROM (SELECT *, day + unnest([-1, 0, 1]) AS near_day FROM located) a
    JOIN located b USING (attacktype1_txt, targtype1_txt)
    WHERE b.day = a.near_day AND a.eventid <> b.eventid AND {{distance_a_to_b}} <= 1.5
),
reached AS (
    SELECT eventid, other FROM links
    UNION
    SELECT r.eventid, l.other FROM reached r JOIN links l ON l.eventid = r.other
)
SELECT eventid, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY eventid
