WITH {{sites}},
{{owners}},
{{district_labels}}
SELECT siret, siren, raison_sociale, codePostalEtablissement AS code_postal,
       created AS dateCreationEtablissement,
       round((DATE '2026-01-01' - created) / 365.25::DOUBLE, 1) AS age_entreprise,
       qpv_code, coalesce(label, qpv_code) AS nom_qpv
FROM sites
LEFT JOIN owners USING (siren)
LEFT JOIN district_labels USING (qpv_code)
WHERE is_active AND is_qpv AND statutDiffusionEtablissement IS DISTINCT FROM 'P'
  AND created BETWEEN DATE '2023-01-01' AND DATE '2026-01-01'
