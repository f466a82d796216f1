WITH {{located}}
SELECT area_id, count(eventid) AS incidents, coalesce(sum(toll), 0)::BIGINT AS casualties,
       max(iyear) FILTER (iyear BETWEEN 1900 AND 2100) AS last_year
FROM watch_areas a
LEFT JOIN (SELECT eventid, iyear, lat, lon, toll FROM located) b
    ON CASE WHEN abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND NOT isnan(radius_km)
            THEN {{distance_a_to_b}} <= radius_km END
GROUP BY area_id
