SELECT request_id, coalesce(bar_interval, '1m') AS bar_interval,
       CASE WHEN symbols_param <> '' THEN 'param' WHEN symbols_variable <> ''
           THEN 'variable' ELSE 'default' END AS origin,
       CASE origin WHEN 'param' THEN symbols_param WHEN 'variable'
           THEN symbols_variable ELSE symbols_default END AS chosen,
       [{{tidy piece}} FOR piece IN string_split(chosen, ',') IF {{tidy piece}} <> ''] AS symbols,
       {{read_time start_date}} AS range_start,
       if(end_date <> '', {{read_time end_date}}, requested_at) AS range_end
FROM backfill_requests
