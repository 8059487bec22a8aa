SELECT pac_run, pac_dv_run, pac_nombre, ate_id, fecha_venc_pago, fecha_pago, dias_morosidad, especialidad_atencion,
       monto_multa
FROM {{fines_of_year}}
