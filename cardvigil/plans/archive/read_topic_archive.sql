WITH lines AS (
    SELECT file_name[:-7] AS topic, row_number() OVER (PARTITION BY file_name ORDER BY line_pos) AS line_no, line_text,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(line_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN line_text END AS parsed
    FROM archive_lines
    WHERE ends_with(file_name, '.jsonl')
), typed AS (
    SELECT *,
        CASE WHEN coalesce(json_type(parsed, 'key'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(parsed, 'value'), 'NULL') IN ('NULL', 'VARCHAR')
            AND coalesce(json_type(parsed, 'ts_ms'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
        THEN parsed END AS doc
    FROM lines
    WHERE NOT regexp_full_match(line_text, '[ \t]*')
)
SELECT topic, line_no, doc ->> 'key' AS msg_key,
    CASE WHEN doc IS NOT NULL THEN coalesce(doc ->> 'value', '') END AS msg_value,
    CASE WHEN doc IS NOT NULL THEN coalesce((doc ->> 'ts_ms')::BIGINT, 0) END AS ts_ms,
    doc IS NULL AS malformed
FROM typed
