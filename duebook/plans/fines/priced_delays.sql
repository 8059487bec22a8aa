-- The fines for the payments in `late`.
WITH delays AS (
    SELECT pac_run,
           nullif(dv_run, '') AS pac_dv_run,
           concat(pnombre, ' ', snombre, ' ', apaterno, ' ', amaterno) AS pac_nombre,
           ate_id, fecha_venc_pago, fecha_pago,
           date_sub('day', fecha_venc_pago, fecha_pago) AS dias_morosidad,
           esp_id, especialidad_atencion, daily_rate,
           fecha_nacimiento AS since, fecha_pago AS until, {{completed_years}} AS age
    FROM late
    JOIN atencion USING (ate_id)
    JOIN paciente USING (pac_run)
    JOIN {{specialty_rates}} USING (esp_id)
)
SELECT delays.*,
       if(anno_ini IS NULL, 0, porcentaje_descto) AS discount,
       round(dias_morosidad * daily_rate * (100 - discount) * 0.01)::BIGINT AS monto_multa
FROM delays
LEFT JOIN porc_descto_3ra_edad ON age BETWEEN anno_ini AND anno_ter
