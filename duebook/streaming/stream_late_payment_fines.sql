WITH late AS (SELECT DISTINCT * FROM pago_atencion WHERE fecha_pago > fecha_venc_pago)
SELECT ate_id, fecha_venc_pago, fecha_pago, pac_run, dias_morosidad, monto_multa
FROM {{priced_delays}}
