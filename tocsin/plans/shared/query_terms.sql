query_terms AS (
    SELECT * FROM (
        SELECT search_id, unnest(tokens) AS term, generate_subscripts(tokens, 1) - 1 AS pos
        FROM (SELECT search_id, regexp_extract_all(lower(query_text), '[\pL\pN]+') AS tokens
              FROM saved_searches)
    )
    WHERE term NOT IN (SELECT word FROM stop_words)
)
