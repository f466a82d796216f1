SELECT iyear, count(*) AS n FROM incident_docs WHERE iyear IS NOT NULL GROUP BY iyear ORDER BY iyear
