WITH RECURSIVE {{sites}},
lineage (siret, forerunner) AS (
    SELECT siret, siret FROM sites
    UNION
    SELECT siret, siretEtablissementPredecesseur
    FROM lineage
    JOIN succession_links ON siretEtablissementSuccesseur = forerunner AND continuiteEconomique
),
origins AS (
    SELECT lineage.siret, forerunner AS origin_siret, created AS origin_date
    FROM lineage
    JOIN sites ON sites.siret = forerunner AND created IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lineage.siret ORDER BY created, forerunner) = 1
)
SELECT siret, origin_siret, origin_date,
       round((coalesce(closed, DATE '2026-01-01') - origin_date) / 365.25::DOUBLE, 1) + 0.0
           AS business_age
FROM sites
LEFT JOIN origins USING (siret)
