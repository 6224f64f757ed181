SELECT * FROM {{decoded_ticks}}
