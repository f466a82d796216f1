WITH {{messages}}
SELECT msg_seq, topic_partition, topic_offset,
       CASE WHEN NOT coalesce(regexp_matches(payload, '\S'), false) THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN coalesce(eventid, '') = '' THEN 'missing_id'
            WHEN len([v FOR v IN held IF v::VARCHAR <> 'null']) > list_count(ints) THEN 'bad_type'
       END AS reason,
       payload
FROM messages
WHERE reason IS NOT NULL
