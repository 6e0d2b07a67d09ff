-- Needs "records", the site records with an as_of column, and their geolocation "positions".
{{cleaned}},
{{owners}},
{{district_labels}},
enriched AS (
    SELECT cleaned.*,
           positions.* EXCLUDE (siret),
           raison_sociale,
           round((coalesce(closed, as_of) - created) / 365.25::DOUBLE, 1) + 0.0 AS age_entreprise,
           coalesce(plg_qp24 NOT IN ('', 'CSZ', 'HZ'), false) AS is_qpv,
           plg_qp24 AS qpv_code,
           coalesce(label, plg_qp24) AS nom_qpv,
           {{zone_quality}} AS qpv_qualite,
           {{geocoding_quality}} AS geocodage_qualite
    FROM cleaned
    LEFT JOIN owners ON owners.siren = cleaned.siren
    LEFT JOIN positions ON positions.siret = cleaned.siret
    LEFT JOIN district_labels ON district_labels.qpv_code = plg_qp24
)
