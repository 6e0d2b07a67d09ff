WITH RECURSIVE {{located_sites}},
neighbours AS MATERIALIZED (
    SELECT a.siret AS one, b.siret AS other
    FROM located_sites a
    JOIN located_sites b ON b.x BETWEEN a.x - 51 AND a.x + 51 AND b.y BETWEEN a.y - 51 AND a.y + 51
    WHERE sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) <= 50
),
-- The smallest core siret spreads between neighbouring core sites until nothing changes.
cores (siret, cluster_siret) USING KEY (siret) AS (
    SELECT one, one FROM neighbours GROUP BY one HAVING count(*) >= 5
    UNION ALL
    SELECT other, min(cores.cluster_siret)
    FROM cores
    JOIN neighbours ON one = cores.siret
    JOIN recurring.cores AS known ON known.siret = other
        AND cores.cluster_siret < known.cluster_siret
    GROUP BY other
)
SELECT one AS siret,
       CASE WHEN count(*) >= 5 THEN 'core' WHEN count(cores.siret) > 0 THEN 'border'
           ELSE 'noise' END
           AS site_role,
       min(cluster_siret) AS cluster_siret
FROM neighbours
LEFT JOIN cores ON cores.siret = other
GROUP BY one
