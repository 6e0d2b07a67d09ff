SELECT DISTINCT siretEtablissementPredecesseur AS old_siret, siret AS new_siret,
       dateDernierTraitementLienSuccession AS link_time, update_id,
       dateDernierTraitementEtablissement AS update_time, codePostalEtablissement AS code_postal
FROM succession_links
JOIN establishment_updates ON siret = siretEtablissementSuccesseur
WHERE update_time BETWEEN link_time - INTERVAL 72 HOUR AND link_time + INTERVAL 72 HOUR
