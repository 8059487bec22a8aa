-- The fines for the payments of the reported year.
WITH late AS (SELECT * FROM pago_atencion WHERE fecha_pago > fecha_venc_pago AND year(fecha_pago) = 2023)
SELECT * FROM {{priced_delays}}
