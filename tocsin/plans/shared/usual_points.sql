usual_points AS (
    SELECT country_txt, provstate, city, lat, lon, count(*) / sum(count(*)) OVER place AS support
    FROM located
    WHERE lower(trim(city, ' ')) NOT IN ('', 'unknown')
    GROUP BY country_txt, provstate, city, lat, lon
    WINDOW place AS (PARTITION BY country_txt, provstate, city)
    QUALIFY sum(count(*)) OVER place >= 5
        AND row_number() OVER (place ORDER BY count(*) DESC, lat, lon) = 1
)
