WITH instalments AS (
    SELECT * FROM {{merged_instalments}} JOIN credito_cliente USING (nro_solic_credito) WHERE nro_cliente IS NOT NULL
), entries AS (
    SELECT nro_cliente, due AS entry_at, 'charge' AS kind, nro_solic_credito, nro_cuota,
           coalesce(valor_cuota, 0) AS amount
    FROM instalments
    UNION ALL
    SELECT nro_cliente, paid, 'payment', nro_solic_credito, nro_cuota, -coalesce(monto_pagado, 0)
    FROM instalments
)
SELECT nro_cliente, row_number() OVER lines AS line_no, entry_at, kind, nro_solic_credito, nro_cuota, amount,
       (sum(amount) OVER lines)::BIGINT AS balance
FROM entries
WHERE entry_at < TIMESTAMP '2024-06-15'
WINDOW lines AS (PARTITION BY nro_cliente ORDER BY entry_at, kind = 'payment', nro_solic_credito, nro_cuota)
