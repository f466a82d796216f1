located AS (
    SELECT *, location.lat AS lat, location.lon AS lon, {{day}} AS day, {{toll}} AS toll
    FROM incident_docs
    WHERE abs(location.lat) <= 90 AND abs(location.lon) <= 180
)
