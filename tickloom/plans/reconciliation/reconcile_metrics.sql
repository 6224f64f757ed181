WITH results AS (SELECT *, ts::DATE AS bar_date FROM {{reconciled_store}})
SELECT * FROM {{outcome_counts symbol, bar_interval, bar_date}}
