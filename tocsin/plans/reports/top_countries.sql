SELECT country_txt, count(*) AS n
FROM incident_docs
WHERE country_txt IS NOT NULL
GROUP BY country_txt
ORDER BY n DESC, country_txt
LIMIT 10
