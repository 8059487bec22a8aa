WITH debts AS (
    SELECT nro_solic_credito, due,
           greatest(coalesce(valor_cuota, 0)
                    - coalesce(CASE WHEN paid < TIMESTAMP '2024-06-15' THEN monto_pagado END, 0), 0) AS owed,
           owed > 0 AND due < TIMESTAMP '2024-06-15' AS overdue
    FROM {{merged_instalments}}
)
SELECT nro_solic_credito, nro_cliente,
       coalesce(sum(owed), 0)::BIGINT AS open_amount,
       count(*) FILTER (overdue) AS overdue_instalments,
       coalesce(sum(owed) FILTER (overdue), 0)::BIGINT AS overdue_amount,
       date_sub('day', min(due) FILTER (overdue), TIMESTAMP '2024-06-15') AS days_past_due,
       CASE WHEN days_past_due IS NULL THEN 'current'
            WHEN days_past_due <= 30 THEN '0-30'
            WHEN days_past_due <= 60 THEN '31-60'
            WHEN days_past_due <= 90 THEN '61-90'
            ELSE 'over_90' END AS bucket
FROM credito_cliente
LEFT JOIN debts USING (nro_solic_credito)
GROUP BY nro_solic_credito, nro_cliente
