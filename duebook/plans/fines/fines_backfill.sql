WITH late AS (SELECT * FROM pago_atencion WHERE fecha_pago > fecha_venc_pago)
SELECT year(fecha_pago) AS report_year, ate_id, pac_run, fecha_venc_pago, fecha_pago, dias_morosidad, monto_multa
FROM {{priced_delays}}
