SELECT topic, count(*) FILTER (NOT malformed) AS messages, count(*) FILTER (malformed) AS malformed_lines
FROM ${read_topic_archive}
GROUP BY ROLLUP (topic)
