upper(replace(regexp_replace($1, '^[[:space:]]+|[[:space:]]+$', '', 'g'), 'ß', 'SS'))
