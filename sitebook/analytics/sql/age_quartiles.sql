WITH {{sites}},
ranked AS (
    SELECT department, is_qpv, count(*) AS site_count,
           list_sort(list(
               round((coalesce(closed, DATE '2026-01-01') - created) / 365.25::DOUBLE, 1) + 0.0
           )) AS ages
    FROM sites
    WHERE created IS NOT NULL
    GROUP BY ALL
)
SELECT department, is_qpv, site_count,
       ages[ceil(0.25 * site_count)::BIGINT] AS age_q1,
       ages[ceil(0.50 * site_count)::BIGINT] AS age_median,
       ages[ceil(0.75 * site_count)::BIGINT] AS age_q3
FROM ranked
