SELECT row_number() OVER (ORDER BY fecha_venc_pago, pac_nombre, ate_id, fecha_pago) AS line_no,
       fecha_venc_pago, pac_nombre, pac_run, ate_id, fecha_pago, monto_multa
FROM {{fines_of_year}}
