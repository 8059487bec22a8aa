-- One row per loan and instalment number.
SELECT nro_solic_credito, nro_cuota,
       max(fecha_venc_cuota) AS due,
       max(valor_cuota) AS valor_cuota,
       max(fecha_pago_cuota) AS paid,
       max(monto_pagado) AS monto_pagado
FROM cuota_credito_cliente
GROUP BY nro_solic_credito, nro_cuota
