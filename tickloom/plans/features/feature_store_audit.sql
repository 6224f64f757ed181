SELECT bar_interval, feature_name, count(*) AS row_count, count(DISTINCT (symbol, ts)) AS key_count,
       count(DISTINCT (symbol, ts)) FILTER (computations > 1) AS recomputed_keys,
       count(DISTINCT (symbol, ts)) FILTER (results > 1) AS conflicting_keys,
       count(*) FILTER (NOT isfinite(feature_value)) AS non_finite_rows,
       count(*) FILTER (computed_at < ts + to_microseconds({{interval_micros}})) AS premature_rows
FROM market_features JOIN (
    SELECT bar_interval, feature_name, symbol, ts, count(DISTINCT computed_at) AS computations,
        count(DISTINCT feature_value) AS results
    FROM market_features GROUP BY ALL
) USING (bar_interval, feature_name, symbol, ts)
GROUP BY 1, 2
