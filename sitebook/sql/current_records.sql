{{record_versions}},
current_records AS (
    SELECT *
    FROM record_versions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY siret
        ORDER BY dateDernierTraitementEtablissement DESC NULLS LAST, update_id DESC NULLS LAST
    )
)
