WITH RECURSIVE {{sites}},
handovers AS (
    SELECT DISTINCT siretEtablissementPredecesseur AS old_siret,
           siretEtablissementSuccesseur AS new_siret, dateLienSuccession AS handover_date
    FROM succession_links
),
chains(origin, reached) AS (
    SELECT old_siret, new_siret FROM handovers
    UNION
    SELECT origin, new_siret FROM chains JOIN handovers ON old_siret = reached
)
SELECT *, 'on_cycle' AS problem
FROM handovers SEMI JOIN chains ON origin = new_siret AND reached = old_siret
WHERE old_siret <> new_siret
UNION ALL
SELECT *, 'link_to_itself' FROM handovers WHERE old_siret = new_siret
UNION ALL
SELECT *, 'unknown_predecessor' FROM handovers ANTI JOIN sites ON siret = old_siret
UNION ALL
SELECT *, 'unknown_successor' FROM handovers ANTI JOIN sites ON siret = new_siret
UNION ALL
SELECT *, 'predecessor_not_yet_created'
FROM handovers SEMI JOIN sites ON siret = old_siret AND created > handover_date
UNION ALL
SELECT *, 'successor_already_closed'
FROM handovers SEMI JOIN sites ON siret = new_siret AND closed < handover_date
