-- The fines for the payments of every year.
WITH late AS (SELECT * FROM pago_atencion WHERE fecha_pago > fecha_venc_pago)
SELECT * FROM {{priced_delays}}
