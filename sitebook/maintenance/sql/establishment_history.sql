WITH {{record_versions}},
moments AS (
    SELECT siret, dateDernierTraitementEtablissement AS valid_from,
           [etatAdministratifEtablissement, codePostalEtablissement,
               activitePrincipaleEtablissement]
               AS tracked
    FROM record_versions
    QUALIFY row_number()
        OVER (PARTITION BY siret, valid_from ORDER BY update_id DESC NULLS LAST) = 1
),
openings AS (
    SELECT *
    FROM moments
    QUALIFY tracked IS DISTINCT FROM lag(tracked)
        OVER (PARTITION BY siret ORDER BY valid_from NULLS FIRST)
)
SELECT siret,
       (row_number() OVER in_time)::INT AS version_number,
       tracked[1] AS etatAdministratifEtablissement,
       tracked[2] AS codePostalEtablissement,
       tracked[3] AS activitePrincipaleEtablissement,
       valid_from,
       lead(valid_from) OVER in_time AS valid_to,
       lead(siret) OVER in_time IS NULL AS is_current
FROM openings
WINDOW in_time AS (PARTITION BY siret ORDER BY valid_from NULLS FIRST)
