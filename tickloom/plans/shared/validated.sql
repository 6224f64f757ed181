-- The messages of the $1 topics with their breaches of the $1 format.
WITH messages AS (
    SELECT * FROM {{parsed topic_messages}}
    WHERE topic = 'market.$1s' OR '$1' = 'candle' AND starts_with(topic, 'market.candles')
),
rules AS (SELECT *, unnest(fields) AS field FROM {{message_rules}} WHERE format = '$1'),
cells AS (
    SELECT message_id, rules.*, json_type(doc, '$.' || field) AS found, doc ->> ('$.' || field) AS content
    FROM (SELECT *, '$1' AS format FROM messages) JOIN rules USING (format)
),
findings AS (
    SELECT message_id, kind <> 'time' OR {{read_time content}} IS NOT NULL AS readable,
           field || ':' || CASE
               WHEN found IS NULL THEN if(required, 'required', NULL)
               WHEN found = 'NULL' AND kind = 'number or null' THEN NULL
               WHEN NOT CASE WHEN kind IN ('text', 'time') THEN found = 'VARCHAR' WHEN kind = 'object'
                   THEN found = 'OBJECT'
                             ELSE found IN ('BIGINT', 'UBIGINT', 'DOUBLE') END THEN 'type'
               WHEN rule = 'range' AND (try_cast(content AS DOUBLE) < 0 OR field = 'confidence'
                   AND try_cast(content AS DOUBLE) > 1) THEN rule
               WHEN NOT regexp_full_match(content, pattern) THEN rule END AS breach
    FROM cells
    UNION ALL
    SELECT message_id, true, field || ':extra'
    FROM (SELECT message_id, unnest(json_keys(doc)) AS field FROM messages) ANTI JOIN rules USING (field)
)
SELECT messages.*, if(doc IS NULL, 'malformed', breaches) AS errors, errors = '' AS valid, valid
    AND readable AS strictly_valid
FROM messages JOIN (
    SELECT message_id, coalesce(string_agg(breach, ',' ORDER BY breach), '') AS breaches, bool_and(readable) AS readable
    FROM findings GROUP BY message_id
) USING (message_id)
