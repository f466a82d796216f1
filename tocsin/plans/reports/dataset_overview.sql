SELECT count(*) AS n, min(iyear) AS min_year, max(iyear) AS max_year,
       count(DISTINCT country_txt) AS countries, count(DISTINCT region_txt) AS regions,
       count(DISTINCT attacktype1_txt) AS attack_types
FROM incident_docs
