WITH raw AS (SELECT * FROM csv_rows), {{vetted_records}}
SELECT source_file, count(*) AS rows_read, count(*) FILTER (accepted) AS sent,
       count(*) FILTER (NOT accepted) AS errors
FROM vetted
GROUP BY ROLLUP (source_file)
