WITH late AS (
    SELECT * FROM pago_atencion WHERE fecha_pago > fecha_venc_pago AND year(fecha_pago) BETWEEN 2021 AND 2024
), states (load_no, accepted, stored_year, dated) AS (
    VALUES (1, true, 2021, false), (2, true, 2022, false), (3, false, 2022, false),
           (4, true, 2023, true), (5, true, 2024, true)
)
SELECT load_no::BIGINT AS load_no, accepted,
       'pac_run,pac_dv_run,pac_nombre,ate_id,fecha_venc_pago,fecha_pago,dias_morosidad,especialidad_atencion,'
           || if(dated, 'monto_multa,report_year', 'monto_multa') AS table_columns,
       count(ate_id) AS table_rows,
       count(ate_id) FILTER (load_no = 4) AS rows_with_year,
       coalesce(sum(monto_multa), 0)::BIGINT AS fines
FROM states
LEFT JOIN {{priced_delays}} ON year(fecha_pago) = stored_year
GROUP BY load_no, accepted, dated
