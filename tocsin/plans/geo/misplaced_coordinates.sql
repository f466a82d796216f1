WITH {{located}}, {{usual_points}}
SELECT eventid, city, a.lat, a.lon, b.lat AS usual_lat, b.lon AS usual_lon,
       {{distance_a_to_b}} AS distance_km
FROM located a JOIN usual_points b USING (country_txt, provstate, city)
WHERE distance_km > 200
