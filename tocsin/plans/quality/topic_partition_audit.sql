WITH stepped AS (
    SELECT *,
           topic_offset - lag(topic_offset)
               OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS step,
           value IS NOT NULL AND msg_seq > min(msg_seq) OVER (PARTITION BY value) AS is_resend
    FROM topic_messages
)
SELECT topic_partition, count(*) AS messages, min(topic_offset) AS first_offset,
       max(topic_offset) AS last_offset,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS total_bytes,
       count(*) FILTER (is_resend) AS resends
FROM stepped
GROUP BY topic_partition
