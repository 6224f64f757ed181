SELECT * EXCLUDE (valid) FROM {{reconciled_store}} WHERE valid AND ts >= {{now}} - INTERVAL 10 MINUTE AND ts < {{now}}
