WITH {{sites}}
SELECT closing.siret AS old_siret, opening.siret AS new_siret, siren,
       (opening.created - closing.closed)::INT AS gap_days,
       closing.qpv_code AS old_code, opening.qpv_code AS new_code
FROM sites closing
JOIN sites opening USING (siren)
WHERE opening.siret <> closing.siret AND abs(opening.created - closing.closed) <= 90
QUALIFY row_number() OVER (PARTITION BY old_siret ORDER BY abs(gap_days), new_siret) = 1
