WITH RECURSIVE {{sites}},
open_sites AS (SELECT siret AS reached FROM sites WHERE is_active),
steps AS (
    SELECT siretEtablissementPredecesseur AS reached, siretEtablissementSuccesseur AS successor
    FROM succession_links
    WHERE reached <> successor AND reached NOT IN (FROM open_sites)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY reached ORDER BY dateLienSuccession DESC NULLS LAST, successor
    )
),
walks (siret, reached, passed) AS (
    SELECT siret, siret, []::VARCHAR[] FROM sites WHERE etatAdministratifEtablissement = 'F'
    UNION ALL
    SELECT siret, successor, list_append(passed, reached)
    FROM walks
    JOIN steps USING (reached)
    WHERE NOT list_contains(passed, reached)
),
ends AS (
    SELECT *, list_contains(passed, reached) AS is_cycle
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY siret ORDER BY len(passed) DESC) = 1
)
SELECT siret,
       CASE WHEN is_cycle THEN 'cycle' WHEN reached IN (FROM open_sites) THEN 'active'
           ELSE 'dead_end' END AS outcome,
       if(is_cycle, NULL, reached) AS final_siret,
       if(is_cycle, NULL, len(passed))::INT AS hops
FROM ends
