siren, siret, type_etablissement, raison_sociale, code_postal, ville, adresse,
dateCreationEtablissement, etatAdministratifEtablissement, dateFermetureEtablissement,
age_entreprise, is_qpv, qpv_code, nom_qpv, qpv_qualite, geocodage_qualite
