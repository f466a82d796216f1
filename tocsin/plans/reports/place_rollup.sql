SELECT (4 - bit_count(grouping(region_txt, country_txt, provstate, city)))::INT AS depth,
       region_txt, country_txt, provstate, city, count(*) AS incidents,
       coalesce(sum(nkill), 0)::BIGINT AS killed, coalesce(sum(nwound), 0)::BIGINT AS wounded
FROM incident_docs
GROUP BY ROLLUP (region_txt, country_txt, provstate, city)
HAVING list_count([region_txt, country_txt, provstate, city]) = depth
