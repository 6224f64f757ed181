if(json_type(doc, '$.$1') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(doc ->> '$.$1' AS DOUBLE), NULL)
