WITH {{located}}, {{usual_points}}
SELECT eventid, city, lat AS usual_lat, lon AS usual_lon, support
FROM incident_docs JOIN usual_points USING (country_txt, provstate, city)
WHERE eventid NOT IN (SELECT eventid FROM located)
