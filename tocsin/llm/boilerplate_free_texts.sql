WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text,
           count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
), lines AS (
    SELECT page, source, host_pages, place, line, trim(line, E' \t\r') AS bare
    FROM (SELECT *, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS place
          FROM numbered)
), weighed AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS line_pages,
           bare <> '' AND line_pages >= 5 AND line_pages / host_pages > 0.02 AS goes
    FROM lines
), cleaned AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS kept,
           count(*) AS n_lines, count(*) FILTER (goes) AS n_lines_removed
    FROM weighed
    GROUP BY page
)
SELECT doc_id, source, kept AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_lines_removed, 0) AS n_lines_removed
FROM numbered LEFT JOIN cleaned USING (page)
