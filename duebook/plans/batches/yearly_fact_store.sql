WITH facts(table_name, moment, job_key, taken) AS (
    SELECT 'credito_cliente', fecha_otorga_cred, nro_cliente,
           fecha_otorga_cred <= make_date(year(fecha_otorga_cred), 12, 31)
    FROM credito_cliente
    UNION ALL
    SELECT 'atencion', fecha_atencion, med_run, fecha_atencion IS NOT NULL FROM atencion
    UNION ALL
    SELECT 'pago_atencion', fecha_pago, ate_id, fecha_pago > fecha_venc_pago FROM pago_atencion
)
SELECT table_name, year(moment) AS fact_year, count(*) AS stored_rows, count(*) FILTER (taken) AS job_rows,
       count(DISTINCT job_key) FILTER (taken) AS job_keys,
       min(moment) FILTER (taken) AS first_at, max(moment) FILTER (taken) AS last_at
FROM facts
GROUP BY ALL
