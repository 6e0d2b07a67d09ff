WITH {{sites}},
{{current_records}},
views AS (
    SELECT siret, DATE '2026-01-01' AS day, created, etatAdministratifEtablissement AS state,
           statutDiffusionEtablissement AS diffusion
    FROM sites
    UNION ALL
    SELECT siret, DATE '2026-02-01', created, etatAdministratifEtablissement,
           statutDiffusionEtablissement
    FROM (SELECT *, {{dated_columns}} FROM current_records)
),
verdicts AS (
    SELECT siret, day,
           CASE WHEN state IS DISTINCT FROM 'A' THEN 'not_active'
                WHEN diffusion = 'P' THEN 'opted_out'
                WHEN created BETWEEN day - INTERVAL 3 YEAR AND day THEN 'listed'
                ELSE 'not_young' END AS verdict
    FROM views
),
compared AS (
    SELECT siret,
           coalesce(any_value(verdict) FILTER (day = '2026-01-01'), 'not_registered') AS earlier,
           any_value(verdict) FILTER (day = '2026-02-01') AS later
    FROM verdicts
    GROUP BY siret
)
SELECT siret, qpv_code,
       if(later = 'listed', 'joined', 'left') AS change_type,
       if(later = 'listed', earlier, later) AS obstacle
FROM compared
JOIN districts USING (siret)
WHERE (earlier = 'listed') <> (later = 'listed')
