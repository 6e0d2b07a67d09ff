WITH {{record_versions}},
known AS (
    SELECT *
    FROM (SELECT *, DATE '2026-01-01' + unnest([0, 7, 14, 21, 28]) AS known_on FROM record_versions)
    WHERE update_id IS NULL OR received_at < known_on
    QUALIFY 1 = row_number() OVER (
        PARTITION BY known_on, siret
        ORDER BY dateDernierTraitementEtablissement DESC NULLS LAST, update_id DESC NULLS LAST
    )
)
SELECT known_on, {{department}} AS department,
       count(*) AS site_count,
       count(*) FILTER (etatAdministratifEtablissement = 'A') AS active_count
FROM known
GROUP BY ALL
