-- The merge of two relations named official and calculated.
SELECT coalesce(a.event_id, b.event_id) AS event_id, symbol, bar_interval, ts,
       coalesce(a.open, b.open) AS open, coalesce(a.high, b.high) AS high, coalesce(a.low, b.low) AS low,
       coalesce(a.close, b.close) AS close, coalesce(a.volume, b.volume) AS volume,
       CASE WHEN b.open IS NULL THEN 'raw_only' WHEN a.open IS NULL THEN 'calculated_only'
            WHEN {{sides_agree}} THEN 'matched' ELSE 'corrected' END AS reconciliation_status
FROM official a FULL JOIN calculated b USING (symbol, bar_interval, ts)
WHERE bar_interval IN ('1m', '5m')
