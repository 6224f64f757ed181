SELECT DISTINCT symbol, ts, price, volume FROM {{priced_ticks}}
