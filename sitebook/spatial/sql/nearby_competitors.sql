WITH {{located_sites}},
considered AS (
    SELECT siret, siren, activitePrincipaleEtablissement AS activity, x, y
    FROM located_sites
    WHERE siren IS NOT NULL AND activity IS NOT NULL
),
rivals AS (
    SELECT own.siret, sqrt((own.x - other.x) ** 2 + (own.y - other.y) ** 2) AS metres
    FROM considered own
    JOIN considered other USING (activity)
    WHERE own.siren <> other.siren AND metres <= 250
)
SELECT siret, count(metres) AS competitor_count, min(metres) AS nearest_m
FROM considered
LEFT JOIN rivals USING (siret)
GROUP BY siret
