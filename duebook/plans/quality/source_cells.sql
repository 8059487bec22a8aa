-- Rows, nulls and empty texts per source column. Each value is boxed in a list, and one unboxed row of
-- nulls keeps the columns of an empty table in the result.
WITH cells AS (
    SELECT 'catalogo' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM catalogo UNION ALL BY NAME SELECT NULL AS codigo)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'porc_descto_3ra_edad' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM porc_descto_3ra_edad UNION ALL BY NAME SELECT NULL AS anno_ini)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cliente' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM cliente UNION ALL BY NAME SELECT NULL AS nro_cliente)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'credito_cliente' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM credito_cliente UNION ALL BY NAME SELECT NULL AS nro_solic_credito)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cuota_credito_cliente' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM cuota_credito_cliente UNION ALL BY NAME SELECT NULL AS nro_solic_credito)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loyalty_requests' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM loyalty_requests UNION ALL BY NAME SELECT NULL AS request_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'deferral_requests' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM deferral_requests UNION ALL BY NAME SELECT NULL AS request_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'empleado' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM empleado UNION ALL BY NAME SELECT NULL AS id_emp)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'paciente' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM paciente UNION ALL BY NAME SELECT NULL AS pac_run)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'medico' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM medico UNION ALL BY NAME SELECT NULL AS med_run)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'atencion' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM atencion UNION ALL BY NAME SELECT NULL AS ate_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pago_atencion' AS table_name, *
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM pago_atencion UNION ALL BY NAME SELECT NULL AS ate_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(cell) AS total_rows,
       count(cell) FILTER (cell[1] IS NULL) AS null_rows,
       count(cell) FILTER (cell[1] = '') AS empty_rows
FROM cells
GROUP BY ALL
