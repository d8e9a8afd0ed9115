WITH logs AS (
    SELECT 'quote_messages' AS log_name, * FROM quote_messages
    UNION ALL BY NAME
    SELECT 'news_messages' AS log_name, * FROM news_messages
), steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER in_order AS step
    FROM logs
    WINDOW in_order AS (PARTITION BY log_name, topic, partition_id ORDER BY msg_offset)
)
SELECT log_name, topic, partition_id,
       count(DISTINCT msg_offset) AS messages,
       count(*) FILTER (step = 0) AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps,
       max(logged_at) AS last_logged_at
FROM steps
GROUP BY ALL
