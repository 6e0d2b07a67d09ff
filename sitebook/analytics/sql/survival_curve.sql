WITH {{sites}},
spells AS (
    SELECT is_qpv, (closed <= DATE '2026-01-01') IS TRUE AS ended,
           (if(ended, closed, DATE '2026-01-01') - created)::INT AS duration_days
    FROM sites
    WHERE created <= DATE '2026-01-01' AND (closed < created) IS NOT TRUE
),
steps AS (
    SELECT is_qpv, duration_days, at_risk, count(*) AS closures
    FROM (
        SELECT *, count(*) OVER (PARTITION BY is_qpv ORDER BY duration_days DESC) AS at_risk
        FROM spells
    )
    WHERE ended
    GROUP BY ALL
)
SELECT *,
       product(1 - closures / at_risk) OVER (PARTITION BY is_qpv ORDER BY duration_days) AS survival
FROM steps
