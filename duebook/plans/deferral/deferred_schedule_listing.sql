WITH deferred AS (
    SELECT *, false AS is_new FROM {{instalments_after_waivers}}
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM {{appended_instalments}}
)
SELECT *,
       row_number() OVER (
           PARTITION BY nro_solic_credito
           ORDER BY nro_cuota, fecha_venc_cuota, valor_cuota, fecha_pago_cuota, monto_pagado, saldo_por_pagar,
                    cod_forma_pago
       ) AS line_no
FROM deferred
WHERE nro_solic_credito IN (SELECT nro_solic_credito FROM deferral_requests)
