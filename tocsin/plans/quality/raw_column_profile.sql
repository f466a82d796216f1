WITH cells AS (
    SELECT field, value, count(nullif(value, '')) OVER (PARTITION BY field, value) AS alike
    FROM csv_rows
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (row_id, source_file))))
)
SELECT field, count(*) - count(value) AS null_count, count(*) FILTER (value = '') AS empty_count,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length,
       first(nullif(value, '') ORDER BY alike DESC, value) AS top_value, max(alike) AS top_count
FROM cells
GROUP BY field
