SELECT DISTINCT request_seq, "timestamp" AS raw_text, {{instant}} AS parsed,
       {{time_format}} AS format_name
FROM index_requests
