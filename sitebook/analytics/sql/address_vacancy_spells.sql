WITH {{sites}},
stays AS (
    SELECT [postal_area, street_number, street_name] AS address, created, closed
    FROM sites
    WHERE has_address AND created IS NOT NULL AND (closed <= created) IS NOT TRUE
),
-- A vacancy begins on a closing day that no other stay covers, and ends with the next opening.
gaps AS (
    SELECT address, leaving.closed AS vacant_from,
           min(other.created) FILTER (other.created > leaving.closed) AS reoccupied_on
    FROM stays leaving
    JOIN stays other USING (address)
    GROUP BY address, leaving.closed
    HAVING NOT bool_or(
        other.created <= leaving.closed AND (other.closed IS NULL OR other.closed > leaving.closed)
    )
)
SELECT address[1] AS code_postal, address[2] AS street_number, address[3] AS street_name,
       vacant_from, reoccupied_on, (reoccupied_on - vacant_from)::INT AS vacant_days
FROM gaps
WHERE reoccupied_on IS NOT NULL
