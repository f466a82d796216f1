WITH raw AS (SELECT * FROM csv_rows), {{vetted_records}},
faulted AS (SELECT *, list_position([p IS NULL FOR p IN parts], true) AS fault FROM coerced)
SELECT row_id, source_file, eventid, ['iyear', 'imonth', 'iday'][fault] AS bad_field,
       [iyear, imonth, iday][fault] AS bad_value
FROM faulted
WHERE fault > 0
