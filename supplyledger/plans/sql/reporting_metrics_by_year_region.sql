-- Named reporting metrics per period year and region.
SELECT CAST(year(period_end_date) AS VARCHAR) AS period_year, parent_zone_name, count(*) AS count,
       count(*) FILTER (WHERE reporting_status = 'Reported') AS reported_count,
       count(*) FILTER (WHERE reporting_status IS DISTINCT FROM 'Reported') AS missed_count,
       count(*) FILTER (WHERE reporting_status = 'Reported') / count(*) AS reporting_rate
FROM mart_reporting_status GROUP BY 1, 2
