SELECT imonth, coalesce(strftime(try(make_date(2000, imonth, 1)), '%b'), 'Unknown') AS month_name,
       count(*) AS n
FROM incident_docs
WHERE imonth IS NOT NULL
GROUP BY imonth
ORDER BY imonth
