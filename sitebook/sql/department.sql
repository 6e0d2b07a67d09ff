nullif(regexp_extract(codePostalEtablissement, '^[0-9]{2}'), '')
