WITH {{owners}}
SELECT siren, siret, raison_sociale FROM establishments LEFT JOIN owners USING (siren)
