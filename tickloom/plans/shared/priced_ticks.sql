SELECT * FROM {{decoded_ticks}} WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
