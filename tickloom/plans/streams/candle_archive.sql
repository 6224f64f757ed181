SELECT * EXCLUDE (topic, message_id),
       if(topic = 'market.candles.calculated', 'calculated', 'raw') || '/candles/symbol=' || symbol
           || strftime(ts, '/year=%Y/month=%m/day=%d') || '/interval=' || bar_interval || '/source=' || source AS folder
FROM {{published_candles}}
QUALIFY row_number() OVER (PARTITION BY symbol, bar_interval, ts, source ORDER BY created_at DESC, message_id DESC) = 1
