WITH numbers AS (
    SELECT nro_solic_credito, nro_cuota, count(*) AS holders, max(fecha_venc_cuota) AS due,
           count(*) FILTER (valor_cuota - monto_pagado IS NOT NULL
                            AND saldo_por_pagar <> greatest(valor_cuota - monto_pagado, 0)) AS wrong
    FROM cuota_credito_cliente
    GROUP BY ALL
), ordered AS (
    SELECT *, lag(due) OVER (PARTITION BY nro_solic_credito, due IS NULL ORDER BY nro_cuota) AS previous_due
    FROM numbers
), schedules AS (
    SELECT nro_solic_credito,
           coalesce(sum(holders), 0)::BIGINT AS instalment_rows,
           greatest(max(nro_cuota), 0) - count(*) FILTER (nro_cuota >= 1) AS missing_numbers,
           count(*) FILTER (holders > 1) AS repeated_numbers,
           count(*) FILTER (due <= previous_due) AS date_reversals,
           coalesce(sum(wrong), 0)::BIGINT AS wrong_balances
    FROM ordered
    FULL JOIN credito_cliente USING (nro_solic_credito)
    GROUP BY 1
)
SELECT *
FROM schedules
WHERE instalment_rows = 0 OR missing_numbers + repeated_numbers + date_reversals + wrong_balances > 0
