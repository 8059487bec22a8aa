SELECT r.nro_solic_credito, r.nro_cliente, q.nro_cuota,
       q.fecha_pago_cuota AS old_fecha_pago,
       q.monto_pagado AS old_monto_pagado,
       q.saldo_por_pagar AS old_saldo,
       q.fecha_venc_cuota AS new_fecha_pago,
       q.valor_cuota AS new_monto_pagado,
       greatest(coalesce(q.valor_cuota, 0) - coalesce(q.monto_pagado, 0), 0) AS forgiven,
       q.fecha_pago_cuota IS NOT NULL OR q.monto_pagado IS NOT NULL AS overwrote_payment
FROM {{assessed_requests}} r
JOIN cuota_credito_cliente q ON q.nro_solic_credito = r.nro_solic_credito AND q.nro_cuota = r.last_nro_cuota
WHERE r.outcome = 'accepted' AND r.waived
