WITH {{current_records}}
SELECT DISTINCT siret, siren, codePostalEtablissement AS code_postal,
       libelleCommuneEtablissement AS ville
FROM establishments
ANTI JOIN (FROM current_records WHERE statutDiffusionEtablissement = 'P') USING (siret)
ANTI JOIN (FROM legal_units WHERE statutDiffusionUniteLegale = 'P') USING (siren)
