-- The rows of $1 with the payload as doc, which is null unless it is one strict JSON object.
SELECT * EXCLUDE (lenient),
       if((SELECT count(*) = count(DISTINCT (parent, key))
           AND bool_and(type <> 'DOUBLE' OR isfinite(try_cast(atom AS DOUBLE)))
           FROM json_tree(lenient)), lenient, NULL) AS doc
FROM (
    SELECT *, if(json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'),
                 payload, NULL) AS lenient
    FROM $1
)
