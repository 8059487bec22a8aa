WITH layouts(table_name, names) AS (VALUES
    ('cliente_todosuma', ['nro_cliente', 'run_cliente', 'nombre_cliente', 'tipo_cliente', 'monto_solic_creditos',
                          'monto_pesos_todosuma']),
    ('cuota_credito_cliente', ['nro_solic_credito', 'nro_cuota', 'fecha_venc_cuota', 'valor_cuota', 'fecha_pago_cuota',
                               'monto_pagado', 'saldo_por_pagar', 'cod_forma_pago']),
    ('usuario_clave', ['id_emp', 'numrun_emp', 'dvrun_emp', 'nombre_empleado', 'nombre_usuario', 'clave_usuario']),
    ('pago_moroso', ['pac_run', 'pac_dv_run', 'pac_nombre', 'ate_id', 'fecha_venc_pago', 'fecha_pago',
                     'dias_morosidad', 'especialidad_atencion', 'monto_multa']),
    ('medico_servicio_comunidad', ['id_med_scomun', 'unidad', 'run_medico', 'nombre_medico', 'correo_institucional',
                                   'total_aten_medicas', 'destinacion'])
), contents(table_name, cells) AS (
    SELECT 'cliente_todosuma', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM {{loyalty_points}})
    UNION ALL
    SELECT 'cuota_credito_cliente', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM {{instalment_deferral}})
    UNION ALL
    SELECT 'usuario_clave', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM {{employee_credentials}})
    UNION ALL
    SELECT 'pago_moroso', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM {{late_payment_fines}})
    UNION ALL
    SELECT 'medico_servicio_comunidad', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{community_service}} WHERE {{assignments_pass_checks}})
), described AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_no FROM layouts
), cells AS (
    SELECT described.*, cells IS NOT NULL AS is_row, cells[column_no] AS cell,
           regexp_matches(column_name, '^(run|nombre|tipo|clave|correo|especialidad)_|dv|nombre$|^unidad|^dest') AS is_text
    FROM described LEFT JOIN contents USING (table_name)
)
SELECT table_name, column_name, column_no, count(*) FILTER (is_row) AS table_rows, count(cell) AS filled,
       count(DISTINCT cell) AS distinct_values,
       CASE WHEN column_name NOT LIKE 'fecha%'
            THEN coalesce(sum(if(is_text, length(cell), TRY_CAST(cell AS BIGINT))), 0) END::DECIMAL(38, 0) AS total,
       (table_name = 'usuario_clave')::BIGINT AS refused_inserts
FROM cells
GROUP BY table_name, column_name, column_no
