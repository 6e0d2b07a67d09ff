WITH {{sites}},
site_months AS (
    SELECT department, is_qpv, created, closed,
           (DATE '2016-01-01' + to_months(unnest(range(120))::INT))::DATE AS month_start
    FROM sites
    WHERE created IS NOT NULL AND (closed < created) IS NOT TRUE
)
SELECT department, is_qpv, month_start,
       count(*) FILTER (created BETWEEN month_start AND last_day(month_start)) AS openings,
       count(*) FILTER (closed BETWEEN month_start AND last_day(month_start)) AS closures,
       count(*) FILTER (
           created <= last_day(month_start) AND (closed <= last_day(month_start)) IS NOT TRUE
       ) AS open_sites
FROM site_months
GROUP BY ALL
