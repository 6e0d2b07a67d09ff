WITH releases AS (
    SELECT true AS is_new, siret, qualite_xy, plg_qp24, plg_code_commune FROM geolocation
    UNION ALL
    SELECT false, SIRET, QUALITE_XY::VARCHAR, PLG_QP24, PLG_CODE_COMMUNE FROM geolocation_prior
),
best AS (
    SELECT is_new, siret, [qualite_xy, plg_qp24, plg_code_commune] AS codes
    FROM releases
    WHERE siret IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_new, siret
        ORDER BY qualite_xy NULLS LAST, plg_qp24 NULLS LAST, plg_code_commune NULLS LAST
    )
)
SELECT siret,
       coalesce(later.codes, earlier.codes)[1] AS qualite_xy,
       coalesce(later.codes, earlier.codes)[2] AS plg_qp24,
       coalesce(later.codes, earlier.codes)[3] AS plg_code_commune,
       CASE
           WHEN earlier.codes IS NULL THEN 'inserted'
           WHEN later.codes IS NULL THEN 'retained'
           WHEN later.codes IS DISTINCT FROM earlier.codes THEN 'updated'
           ELSE 'unchanged'
       END AS merge_action
FROM (FROM best WHERE is_new) later
FULL JOIN (FROM best WHERE NOT is_new) earlier USING (siret)
