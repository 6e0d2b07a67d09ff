WITH {{sites}},
{{owners}},
units AS (
    SELECT DISTINCT siren, raison_sociale, postal_area, street_name,
           regexp_replace(upper(raison_sociale), '[^\pL0-9]', '', 'g') AS form
    FROM sites
    JOIN owners USING (siren)
    WHERE etablissementSiege AND length(form) >= 6
)
SELECT DISTINCT a.siren AS siren_a, b.siren AS siren_b, a.raison_sociale AS name_a,
       b.raison_sociale AS name_b,
       -- levenshtein counts bytes, so each character first becomes a one-byte stand-in.
       levenshtein(translate(a.form, letters, codes), translate(b.form, letters, codes))::INT
           AS edit_distance
FROM (
    SELECT a, b,
           array_to_string(list_distinct(string_split(a.form || b.form, '')), '') AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS codes
    FROM units a
    JOIN units b ON a.postal_area = b.postal_area AND a.street_name = b.street_name
    WHERE a.siren < b.siren AND abs(length(a.form) - length(b.form)) <= 2
)
WHERE edit_distance <= 2
