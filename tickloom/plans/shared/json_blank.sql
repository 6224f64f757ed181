coalesce(json_type(doc, '$.$1'), 'NULL') = 'NULL'
