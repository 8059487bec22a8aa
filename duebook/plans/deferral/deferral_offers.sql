WITH proposals AS (
    SELECT a.nro_solic_credito, a.nro_cliente, days_past_due, p.nombre AS product,
           overdue_instalments AS cant_postergar, overdue_instalments AS step,
           q.fecha_venc_cuota AS last_due, q.valor_cuota, q.monto_pagado, b.loans > 1 AS waived
    FROM {{loan_arrears_aging}} a
    JOIN credito_cliente l USING (nro_solic_credito)
    JOIN catalogo p ON p.lista = 'credito' AND p.codigo = l.cod_credito
    JOIN {{last_instalment_per_loan}} e USING (nro_solic_credito)
    JOIN cuota_credito_cliente q USING (nro_solic_credito, nro_cuota)
    LEFT JOIN {{yearly_borrowing}} b ON b.nro_cliente = a.nro_cliente AND b.loan_year = 2023
    WHERE days_past_due <= 90 AND holders = 1 AND a.nro_cliente IS NOT NULL
      AND NOT EXISTS (FROM deferral_requests r WHERE r.nro_solic_credito = a.nro_solic_credito)
)
SELECT nro_solic_credito, nro_cliente, days_past_due, step AS new_instalments,
       {{rate_for_request}} AS rate,
       round(valor_cuota * (1 + rate))::BIGINT AS new_value,
       {{due_months_later}} AS new_last_due,
       CASE WHEN waived THEN greatest(coalesce(valor_cuota, 0) - coalesce(monto_pagado, 0), 0) ELSE 0 END AS forgiven
FROM proposals
