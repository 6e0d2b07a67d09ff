WITH edits AS (
    SELECT siren, dateDernierTraitementEtablissement AS edited_at,
           etatAdministratifEtablissement AS state,
           edited_at > lag(edited_at)
               OVER (PARTITION BY siren ORDER BY edited_at) + INTERVAL 30 MINUTE
               AS after_pause
    FROM (SELECT DISTINCT * FROM establishment_updates)
    WHERE siren IS NOT NULL
)
SELECT siren, min(edited_at) AS burst_start, max(edited_at) AS burst_end,
       count(*) AS update_count, count(*) FILTER (state = 'F') AS closed_count
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY siren ORDER BY edited_at) AS burst
    FROM edits
)
GROUP BY siren, burst
