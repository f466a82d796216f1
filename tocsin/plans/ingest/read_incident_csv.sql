WITH {{export_records}}
SELECT * EXCLUDE (line_no) FROM raw
