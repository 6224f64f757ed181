SELECT message_id, valid, strictly_valid, errors FROM {{validated candle}}
