WITH {{sites}},
checks AS (
    SELECT siret, 'siret' AS rule_name, siret AS raw_value,
           regexp_full_match(siret, '\d{14}') AS holds
    FROM sites
    UNION ALL
    SELECT siret, 'siren', siren, regexp_full_match(siren, '\d{9}') FROM sites
    UNION ALL
    SELECT siret, 'postal_code', codePostalEtablissement,
           regexp_full_match(codePostalEtablissement, '\d{5}|\[ND\]')
    FROM sites
    UNION ALL
    SELECT siret, 'state', etatAdministratifEtablissement,
           etatAdministratifEtablissement IN ('A', 'F')
    FROM sites
    UNION ALL
    SELECT siret, 'creation_date', dateCreationEtablissement, created IS NOT NULL FROM sites
    UNION ALL
    SELECT siret, 'closure_date', dateDebut, closed IS NOT NULL AND (closed < created) IS NOT TRUE
    FROM sites
    WHERE etatAdministratifEtablissement = 'F'
)
SELECT siret, rule_name, raw_value FROM checks WHERE holds IS NOT TRUE
