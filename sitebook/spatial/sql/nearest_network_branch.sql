WITH {{located_sites}},
network AS (
    SELECT siren FROM sites WHERE siren IS NOT NULL
    GROUP BY siren ORDER BY count(*) DESC, siren LIMIT 1
),
branches AS (SELECT siret, x, y FROM located_sites SEMI JOIN network USING (siren)),
routed AS (
    SELECT siret, (
        SELECT min({
            metres: round(sqrt((branches.x - prospect.x) ** 2 + (branches.y - prospect.y) ** 2), 3),
            siret: branches.siret
        })
        FROM branches
    ) AS branch
    FROM located_sites prospect
    ANTI JOIN network USING (siren)
    WHERE is_qpv
)
SELECT siret, branch.siret AS branch_siret, branch.metres AS distance_m FROM routed
