{{districts}},
sites AS (
    SELECT *,
           {{dated_columns}},
           coalesce(etatAdministratifEtablissement = 'A', false) AS is_active,
           qpv_code IS NOT NULL AS is_qpv,
           {{department}} AS department,
           left(activitePrincipaleEtablissement, 2) AS division,
           nullif(nullif(upper(regexp_replace(
               codePostalEtablissement, {{white_space}}, '', 'g')), ''), '[ND]') AS postal_area,
           nullif(nullif(upper(regexp_replace(
               numeroVoieEtablissement, {{white_space}}, '', 'g')), ''), '[ND]') AS street_number,
           nullif(nullif(upper(regexp_replace(
               libelleVoieEtablissement, {{white_space}}, '', 'g')), ''), '[ND]') AS street_name,
           postal_area || street_number || street_name IS NOT NULL AS has_address
    FROM (SELECT DISTINCT * FROM establishments)
    LEFT JOIN districts USING (siret)
)
