WITH {{districts}},
{{district_labels}}
SELECT siret, update_id, received_at, siren, codePostalEtablissement AS code_postal, qpv_code,
       coalesce(label, qpv_code) AS nom_qpv
FROM establishment_updates
ANTI JOIN establishments USING (siret)
JOIN districts USING (siret)
LEFT JOIN district_labels USING (qpv_code)
WHERE etatAdministratifEtablissement = 'A' AND statutDiffusionEtablissement IS DISTINCT FROM 'P'
QUALIFY row_number() OVER (PARTITION BY siret ORDER BY received_at, update_id) = 1
