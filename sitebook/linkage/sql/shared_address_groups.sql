WITH RECURSIVE {{sites}},
working AS (SELECT * FROM sites WHERE is_active AND siren IS NOT NULL),
ties AS MATERIALIZED (
    SELECT DISTINCT a.siren AS one, b.siren AS other
    FROM working a
    JOIN working b USING (postal_area, street_number, street_name)
),
-- The smallest siren spreads along the ties until no owner learns of a smaller one.
spread (siren, group_siren) USING KEY (siren) AS (
    SELECT DISTINCT siren, siren FROM working
    UNION ALL
    SELECT other, min(spread.group_siren)
    FROM spread
    JOIN ties ON one = spread.siren
    JOIN recurring.spread AS known ON known.siren = other AND spread.group_siren < known.group_siren
    GROUP BY other
)
SELECT siren, group_siren, count(*) OVER (PARTITION BY group_siren) AS group_size FROM spread
