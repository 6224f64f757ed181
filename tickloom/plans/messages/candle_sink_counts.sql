SELECT topic, published_at::DATE AS publish_date, routed_as,
       if(routed_as = 'spark_streaming', 'calculated/candles', 'raw/candles') AS lake_prefix,
       count(*) FILTER (strictly_valid) AS written,
       count(*) FILTER (NOT strictly_valid) AS rejected,
       count(*) FILTER (strictly_valid AND {{json_text source}} <> routed_as) AS other_source
FROM (SELECT *, if(topic = 'market.candles.calculated', 'spark_streaming', 'yahoo_finance') AS routed_as
    FROM {{validated candle}})
GROUP BY ALL
