CASE WHEN regexp_full_match(dateCreationEtablissement, '\d{4}-\d\d?-\d\d?')
    THEN try_strptime(dateCreationEtablissement, '%Y-%m-%d')::DATE END AS created,
CASE WHEN regexp_full_match(dateDebut, '\d{4}-\d\d?-\d\d?')
    THEN try_strptime(dateDebut, '%Y-%m-%d')::DATE END AS period_start,
CASE WHEN etatAdministratifEtablissement = 'F' THEN period_start END AS closed
