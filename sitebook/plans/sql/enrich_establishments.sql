WITH {{enriched_department}}
SELECT siren, siret, type_etablissement, code_postal, ville, adresse,
       etatAdministratifEtablissement, dateCreationEtablissement, dateDebut,
       dateFermetureEtablissement, raison_sociale, epsg AS EPSG, plg_qp24 AS PLG_QP24,
       qualite_qp24 AS QUALITE_QP24, qualite_xy AS QUALITE_XY, plg_code_commune AS PLG_CODE_COMMUNE,
       is_qpv, qpv_code, qpv_qualite, geocodage_qualite, nom_qpv, age_entreprise
FROM enriched
