WITH people(table_name, row_id, number, dv) AS (
    SELECT 'cliente', nro_cliente, numrun, dvrun FROM cliente
    UNION ALL SELECT 'empleado', id_emp, numrun_emp, dvrun_emp FROM empleado
    UNION ALL SELECT 'paciente', pac_run, pac_run, dv_run FROM paciente
    UNION ALL SELECT 'medico', med_run, med_run, dv_run FROM medico
)
SELECT table_name, row_id,
       {{check_character}} AS expected_dv,
       CASE WHEN expected_dv IS NULL THEN 'no_number'
            WHEN coalesce(dv, '') = '' THEN 'no_dv'
            WHEN dv = expected_dv THEN NULL
            WHEN upper(trim(dv, ' ')) = expected_dv THEN 'format'
            ELSE 'wrong_dv' END AS fault
FROM people
WHERE fault IS NOT NULL
