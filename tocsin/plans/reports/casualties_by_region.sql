SELECT region_txt, sum({{toll}})::BIGINT AS casualties
FROM incident_docs
WHERE region_txt IS NOT NULL
GROUP BY region_txt
ORDER BY casualties DESC, region_txt
