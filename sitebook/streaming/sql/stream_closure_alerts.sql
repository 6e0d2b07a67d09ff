WITH {{record_versions}},
fresh AS (
    SELECT siret, received_at, update_id, etatAdministratifEtablissement AS state,
           dateDernierTraitementEtablissement AS event_time
    FROM record_versions
    WHERE state IN ('A', 'F')
    QUALIFY (event_time < max(event_time) OVER (
        PARTITION BY siret ORDER BY received_at NULLS FIRST, update_id
    )) IS NOT TRUE
)
SELECT update_id, siret, if(state = 'F', 'closed', 'reopened') AS alert_type, event_time
FROM fresh
QUALIFY state <> lag(state) OVER (PARTITION BY siret ORDER BY received_at NULLS FIRST, update_id)
