-- Share of facilities with understocked, adequate and overstocked tracer lines per program in June 2026.
SELECT program_name,
       CAST(count(DISTINCT CASE WHEN stock_status = 'Understocked' THEN facility_id END) AS DOUBLE)
           / CAST(nullif(count(DISTINCT facility_id), 0) AS DOUBLE) AS pct_facilities_understocked,
       CAST(count(DISTINCT CASE WHEN stock_status = 'Adequately stocked' THEN facility_id END) AS DOUBLE)
           / CAST(nullif(count(DISTINCT facility_id), 0) AS DOUBLE) AS pct_facilities_adequately_stocked,
       CAST(count(DISTINCT CASE WHEN stock_status = 'Overstocked' THEN facility_id END) AS DOUBLE)
           / CAST(nullif(count(DISTINCT facility_id), 0) AS DOUBLE) AS pct_facilities_overstocked
FROM mart_tracer_stock_status
WHERE period_end_date >= DATE '2026-06-01' AND period_end_date < DATE '2026-07-01'
GROUP BY 1
ORDER BY 1 NULLS FIRST
LIMIT 10000
