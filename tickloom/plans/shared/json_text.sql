if(json_type(doc, '$.$1') = 'VARCHAR', doc ->> '$.$1', NULL)
