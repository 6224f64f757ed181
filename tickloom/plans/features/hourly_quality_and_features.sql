SELECT symbol, all_passed, count(feature_name) AS features_written
FROM {{symbol_quality}} LEFT JOIN {{newest_features}} USING (symbol)
GROUP BY ALL
