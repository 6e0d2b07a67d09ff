WITH {{sites}}
SELECT year(created)::INT AS cohort_year, is_qpv, horizon_years,
       count(*) AS site_count,
       count(*) FILTER (closed IS NULL OR closed - created >= 365.25 * horizon_years)
           AS survivor_count,
       survivor_count / site_count AS survival_rate
FROM (SELECT *, unnest([1, 3, 5]) AS horizon_years FROM sites)
WHERE (closed < created) IS NOT TRUE AND year(created) + horizon_years <= 2025
GROUP BY 1, 2, 3
