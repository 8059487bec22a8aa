WITH late AS (
    SELECT *, nro_cuota - row_number() OVER (PARTITION BY nro_solic_credito ORDER BY nro_cuota) AS streak
    FROM {{merged_instalments}}
    WHERE due < TIMESTAMP '2024-06-15' AND (paid IS NULL OR paid::DATE > due::DATE)
)
SELECT nro_solic_credito,
       min(nro_cuota) AS first_cuota,
       max(nro_cuota) AS last_cuota,
       count(*) AS instalments,
       count(*) - count(paid) AS still_unpaid
FROM late
GROUP BY nro_solic_credito, streak
HAVING count(*) >= 3
