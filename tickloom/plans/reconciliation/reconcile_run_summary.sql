WITH results AS (SELECT * FROM {{reconciled_store}} WHERE ts >= {{now}} - INTERVAL 10 MINUTE AND ts < {{now}})
SELECT * FROM {{outcome_counts bar_interval}}
