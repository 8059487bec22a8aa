WITH cells(job, row_id, column_name, max_width, content) AS (
    SELECT 'loyalty_points', nro_cliente,
           unnest(['run_cliente', 'nombre_cliente', 'tipo_cliente']),
           unnest([15, 100, 100]),
           unnest([run_cliente, nombre_cliente, tipo_cliente])
    FROM {{loyalty_points}}
    UNION ALL
    SELECT 'employee_credentials', id_emp,
           unnest(['nombre_usuario', 'clave_usuario']),
           unnest([20, 20]),
           unnest([nombre_usuario, clave_usuario])
    FROM {{employee_credentials}}
    UNION ALL
    SELECT 'community_service', med_run,
           unnest(['unidad', 'run_medico', 'nombre_medico', 'correo_institucional', 'total_aten_medicas',
                   'destinacion']),
           unnest([50, 15, 50, 25, 5, 50]),
           unnest([unidad, run_medico, nombre_medico, correo_institucional, total_aten_medicas::VARCHAR, destinacion])
    FROM {{assigned_doctors}}
)
SELECT job, row_id, column_name,
       max_width::BIGINT AS max_width,
       length(content) AS n_chars,
       strlen(content) AS n_bytes,
       n_chars <= max_width AS bytes_only
FROM cells
WHERE strlen(content) > max_width
