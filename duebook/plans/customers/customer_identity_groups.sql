WITH RECURSIVE people AS (
    SELECT DISTINCT numrun, numrun::VARCHAR AS digits,
           [trim(translate(regexp_replace(lower(coalesce(part, '')), '[\x{0300}-\x{036F}]', '', 'g'),
                           'áéíóúüñ', 'aeiouun'), ' ')
            FOR part IN [pnombre, snombre, appaterno, apmaterno]] AS parts
    FROM cliente
    WHERE numrun IS NOT NULL
), links AS (
    SELECT a.numrun, b.numrun AS other
    FROM people a
    JOIN people b ON a.parts = b.parts
    WHERE a.parts[1] <> '' AND a.parts[3] <> ''
      AND CASE WHEN length(a.digits) = length(b.digits) THEN hamming(a.digits, b.digits) = 1 END
), reached AS (
    SELECT DISTINCT numrun, numrun AS other FROM people
    UNION
    SELECT r.numrun, l.other FROM reached r JOIN links l ON l.numrun = r.other
)
SELECT nro_cliente, min(nro_cliente) OVER same_person AS group_id, count(*) OVER same_person AS group_size
FROM cliente
LEFT JOIN (SELECT numrun, min(other) AS person FROM reached GROUP BY numrun) USING (numrun)
WINDOW same_person AS (PARTITION BY person, CASE WHEN person IS NULL THEN nro_cliente END)
