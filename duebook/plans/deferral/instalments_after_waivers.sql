-- The original instalments with a batch's waivers applied.
SELECT q.* REPLACE (
           CASE WHEN r.waived THEN q.fecha_venc_cuota ELSE q.fecha_pago_cuota END AS fecha_pago_cuota,
           CASE WHEN r.waived THEN q.valor_cuota ELSE q.monto_pagado END AS monto_pagado,
           CASE WHEN r.waived THEN 0 ELSE q.saldo_por_pagar END AS saldo_por_pagar)
FROM cuota_credito_cliente q
LEFT JOIN (SELECT * FROM {{assessed_requests}} WHERE outcome = 'accepted') r
       ON r.nro_solic_credito = q.nro_solic_credito AND r.last_nro_cuota = q.nro_cuota
