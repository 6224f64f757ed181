-- Outcomes and coverage of a relation named results, by $1.
SELECT $1,
       count(*) FILTER (valid AND reconciliation_status = 'matched') AS matched,
       count(*) FILTER (valid AND reconciliation_status = 'corrected') AS corrected,
       count(*) FILTER (valid AND reconciliation_status = 'raw_only') AS raw_only,
       count(*) FILTER (valid AND reconciliation_status = 'calculated_only') AS calculated_only,
       count(*) FILTER (NOT valid) AS missing,
       count(*) FILTER (reconciliation_status <> 'calculated_only') AS raw_total,
       (raw_total - raw_only) / nullif(raw_total, 0) AS coverage,
       coalesce(coverage >= 0.99, false) AS passed
FROM results
GROUP BY $1
