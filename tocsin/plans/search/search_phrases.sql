WITH {{summary_terms}}, {{query_terms}},
phrases AS (
    SELECT search_id, list({'term': term, 'pos': pos}) AS parts, min(pos) AS lead_pos,
           arg_min(term, pos) AS term
    FROM query_terms
    GROUP BY search_id
),
starts AS (
    SELECT *, regexp_extract_all(lower(summary), '[\pL\pN]+') AS tokens
    FROM phrases
    JOIN saved_searches USING (search_id)
    JOIN summary_terms USING (term)
    JOIN incident_docs USING (eventid)
    WHERE {{within_years}}
)
SELECT search_id, eventid, count(*) AS occurrences, min(pos)::INT AS first_pos
FROM starts
WHERE len([p FOR p IN parts IF tokens[pos + p.pos - lead_pos + 1] = p.term]) = len(parts)
GROUP BY search_id, eventid
