WITH {{summary_terms}}, {{query_terms}},
hits AS (
    SELECT search_id, {{toll}} AS toll, region_txt, attacktype1_txt, iyear::VARCHAR AS iyear
    FROM (SELECT search_id, list(term) AS wanted FROM query_terms GROUP BY ALL)
    JOIN (SELECT eventid, list(term) AS held FROM summary_terms GROUP BY ALL)
        ON list_has_all(held, wanted)
    JOIN saved_searches USING (search_id)
    JOIN incident_docs USING (eventid)
    WHERE {{within_years}}
)
SELECT search_id, facet, bucket_key, count(*) AS hits, sum(toll)::BIGINT AS casualties
FROM hits UNPIVOT (bucket_key FOR facet IN (region_txt, attacktype1_txt, iyear))
GROUP BY ALL
