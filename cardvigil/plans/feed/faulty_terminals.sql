WITH taken AS (
    SELECT merchant_id, reason, count(*) AS n
    FROM ${checked_messages}
    WHERE json_type(doc, 'merchant_id') = 'VARCHAR'
    GROUP BY ALL
), merchants AS (
    SELECT merchant_id, sum(n)::BIGINT AS messages,
        coalesce(sum(n) FILTER (reason IS NOT NULL), 0)::BIGINT AS rejected,
        first(reason ORDER BY n DESC, reason) FILTER (reason IS NOT NULL) AS top_reason
    FROM taken
    GROUP BY merchant_id
)
SELECT merchant_id, messages, rejected, rejected / messages AS reject_rate, top_reason,
    messages >= 20 AND rejected * sum(messages) OVER () > 2 * messages * sum(rejected) OVER () AS faulty
FROM merchants
