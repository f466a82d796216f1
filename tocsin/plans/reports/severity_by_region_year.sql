SELECT region_txt, iyear, count(*) AS incidents, count(*) FILTER (band = 'Low') AS low,
       count(*) FILTER (band = 'Medium') AS medium, count(*) FILTER (band = 'High') AS high,
       count(*) FILTER (band = 'Critical') AS critical,
       count(*) - count(casualties) AS unknown_counts
FROM (SELECT *, nkill::BIGINT + nwound AS casualties, {{severity}} AS band FROM incident_docs)
WHERE region_txt IS NOT NULL AND iyear IS NOT NULL
GROUP BY region_txt, iyear
