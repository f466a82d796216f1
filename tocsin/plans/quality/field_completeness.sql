WITH checks AS (
    SELECT CASE WHEN iyear BETWEEN 1900 AND 2100 THEN iyear END AS known_year,
           unnest(['date', 'nkill', 'nwound', 'location', 'summary', 'success', 'suicide',
                   'extended', 'country_txt', 'region_txt', 'provstate', 'city', 'attacktype1_txt',
                   'targtype1_txt', 'gname', 'weaptype1_txt']) AS field,
           unnest([{{day}} IS NOT NULL, nkill >= 0, nwound >= 0,
                   abs(location.lat) <= 90 AND abs(location.lon) <= 180
                       AND abs(location.lat) + abs(location.lon) > 0,
                   trim(summary, ' ') <> '']
                  || [v IS NOT NULL FOR v IN [success, suicide, extended]]
                  || [lower(trim(v, ' ')) NOT IN ('', 'unknown')
                      FOR v IN [country_txt, region_txt, provstate, city, attacktype1_txt,
                                targtype1_txt, gname, weaptype1_txt]]) AS passed
    FROM incident_docs
)
SELECT known_year AS iyear, field, count(*) AS documents, count(*) FILTER (passed) AS usable,
       usable / documents AS share
FROM checks
GROUP BY known_year, field
