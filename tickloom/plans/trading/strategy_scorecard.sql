WITH curves AS (
    SELECT *, sum(forward_return) OVER (PARTITION BY strategy ORDER BY ts, event_id) AS curve
    FROM {{scored_signals}} WHERE entry_price > 0 AND exit_price > 0
)
SELECT strategy, count(*) AS signal_count, avg((forward_return > 0)::INT) AS win_rate,
    avg(forward_return) AS mean_return,
       if(count(DISTINCT forward_return) > 1, mean_return / stddev_samp(forward_return), NULL) AS sharpe,
       max(greatest(peak, 0) - curve) AS max_drawdown
FROM (SELECT *, max(curve) OVER (PARTITION BY strategy ORDER BY ts, event_id) AS peak FROM curves)
GROUP BY strategy
