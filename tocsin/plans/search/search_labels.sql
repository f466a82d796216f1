WITH labels AS (
    SELECT eventid, iyear, field,
           [t FOR t IN regexp_extract_all(lower(label), '[\pL\pN]+')
            IF field NOT IN ('country_txt', 'region_txt', 'attacktype1_txt')
               OR NOT list_contains(stops, t)] AS terms
    FROM incident_docs
    UNPIVOT (label FOR field IN (country_txt, region_txt, attacktype1_txt, provstate, city,
                                 targtype1_txt, gname, weaptype1_txt)),
         (SELECT coalesce(list(word), []) AS stops FROM stop_words)
),
sized AS (
    SELECT *, len(terms) AS length, count(*) OVER of_field AS documents,
           avg(len(terms)) OVER of_field AS mean_length
    FROM labels
    WHERE len(terms) > 0
    WINDOW of_field AS (PARTITION BY field)
),
postings AS (
    SELECT eventid, iyear, field, length, documents, mean_length, term, count(*) AS freq,
           count(*) OVER (PARTITION BY field, term) AS holding
    FROM (SELECT *, unnest(terms) AS term FROM sized)
    GROUP BY eventid, iyear, field, length, documents, mean_length, term
),
asked AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(query_text), '[\pL\pN]+'))) AS term
    FROM saved_searches
),
scored AS (
    SELECT search_id, eventid, field,
           sum(ln(1 + (documents - holding + 0.5) / (holding + 0.5))
               * freq / (freq + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
    FROM postings JOIN asked USING (term)
    WHERE {{within_years}}
    GROUP BY ALL
)
SELECT search_id, eventid,
       string_agg(field, ',' ORDER BY list_position(
           ['country_txt', 'region_txt', 'attacktype1_txt', 'provstate', 'city', 'targtype1_txt',
            'gname', 'weaptype1_txt'], field)) AS matched_fields,
       max(score) AS score
FROM scored
GROUP BY ALL
