WITH {{located}},
measured AS (
    SELECT area_id, eventid, {{distance_a_to_b}} AS distance_km
    FROM watch_areas a
    JOIN located b ON abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND NOT isnan(a.lat + a.lon)
)
SELECT area_id,
       row_number() OVER (PARTITION BY area_id ORDER BY round(distance_km, 6), eventid)::INT
           AS position,
       eventid, distance_km
FROM measured
QUALIFY position <= 5
