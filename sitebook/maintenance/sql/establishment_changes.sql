WITH {{current_records}},
cells AS (
    SELECT DISTINCT is_current, siret, column_name, text
    FROM (
        SELECT *, true AS is_current FROM current_records
        UNION ALL BY NAME
        SELECT *, false AS is_current FROM establishments
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        etatAdministratifEtablissement, dateDebut, numeroVoieEtablissement,
        libelleVoieEtablissement, codePostalEtablissement, libelleCommuneEtablissement
    ))
)
SELECT siret, column_name, earlier.text AS old_value, later.text AS new_value
FROM (FROM cells WHERE is_current) later
JOIN (FROM cells WHERE NOT is_current) earlier USING (siret, column_name)
WHERE earlier.text IS DISTINCT FROM later.text
UNION ALL
SELECT siret, 'siret', NULL, siret FROM current_records ANTI JOIN establishments USING (siret)
