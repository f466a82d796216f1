WITH counts AS (
    SELECT 'iyear' AS field, 50 AS size, iyear::VARCHAR AS bucket_key, count(*) AS doc_count,
           row_number() OVER (ORDER BY count(*) DESC, iyear) AS position
    FROM incident_docs WHERE iyear IS NOT NULL GROUP BY iyear
    UNION ALL
    SELECT 'country_txt', 10, country_txt, count(*),
           row_number() OVER (ORDER BY count(*) DESC, country_txt)
    FROM incident_docs WHERE country_txt IS NOT NULL GROUP BY country_txt
)
SELECT field, bucket_key, position::INT AS position, doc_count,
       sum(CASE WHEN position > size THEN doc_count ELSE 0 END) OVER (PARTITION BY field)::BIGINT
           AS other_docs,
       (SELECT count(*) FROM incident_docs) AS total_docs
FROM counts
QUALIFY position <= size
