WITH limited(table_name, names) AS (VALUES
    ('cliente_todosuma', ['run_cliente', 'nombre_cliente', 'tipo_cliente']),
    ('usuario_clave', ['nombre_usuario', 'clave_usuario']),
    ('medico_servicio_comunidad', ['unidad', 'run_medico', 'nombre_medico', 'correo_institucional',
                                   'total_aten_medicas', 'destinacion'])
), offered(table_name, wide) AS (
    SELECT 'cliente_todosuma', [length(run_cliente) > 15, length(nombre_cliente) > 100, length(tipo_cliente) > 100]
    FROM {{loyalty_points}}
    UNION ALL
    SELECT 'usuario_clave', [length(nombre_usuario) > 20, length(clave_usuario) > 20] FROM {{employee_credentials}}
    UNION ALL
    SELECT 'medico_servicio_comunidad',
           [length(unidad) > 50, length(run_medico) > 15, length(nombre_medico) > 50,
            length(correo_institucional) > 25, total_aten_medicas > 99999, length(destinacion) > 50]
    FROM {{assigned_doctors}}
), counted AS (
    SELECT table_name, count(wide) AS all_rows, count(*) FILTER (list_contains(wide, true)) AS oversized
    FROM limited LEFT JOIN offered USING (table_name) GROUP BY table_name
), failed AS (
    SELECT table_name, string_agg(names[place], ',' ORDER BY place) AS failed
    FROM (SELECT DISTINCT table_name, generate_subscripts(wide, 1) AS place, unnest(wide) AS too_wide FROM offered)
    JOIN limited USING (table_name) WHERE too_wide GROUP BY table_name
)
SELECT table_name, load_no::BIGINT AS load_no,
       all_rows - if(load_no = 1, oversized, 0) AS offered_rows,
       if(load_no = 1, 0, oversized) AS oversized_rows,
       oversized_rows = 0 AS accepted,
       CASE WHEN load_no = 2 THEN failed END AS failed_columns,
       all_rows - oversized AS table_rows
FROM (SELECT *, unnest([1, 2]) AS load_no FROM counted LEFT JOIN failed USING (table_name))
