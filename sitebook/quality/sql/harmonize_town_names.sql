WITH towns AS (
    SELECT DISTINCT siret, codeCommuneEtablissement AS commune_code,
           libelleCommuneEtablissement AS ville
    FROM establishments
),
winners AS (
    SELECT commune_code, ville AS winner
    FROM towns
    WHERE ville IS NOT NULL
    GROUP BY commune_code, ville
    QUALIFY row_number() OVER (PARTITION BY commune_code ORDER BY count(*) DESC, ville) = 1
)
SELECT siret, commune_code, ville,
       if(commune_code IS NULL, ville, winner) AS usual_ville,
       usual_ville IS DISTINCT FROM ville AS changed
FROM towns
LEFT JOIN winners USING (commune_code)
