WITH records(table_name, row_key, content) AS (
    SELECT 'catalogo', concat_ws('/', codigo, lista),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM catalogo
    UNION ALL
    SELECT 'porc_descto_3ra_edad', concat_ws('/', anno_ini),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM porc_descto_3ra_edad
    UNION ALL
    SELECT 'cliente', concat_ws('/', nro_cliente),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM cliente
    UNION ALL
    SELECT 'credito_cliente', concat_ws('/', nro_solic_credito),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM credito_cliente
    UNION ALL
    SELECT 'cuota_credito_cliente', concat_ws('/', nro_solic_credito, nro_cuota),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM cuota_credito_cliente
    UNION ALL
    SELECT 'loyalty_requests', concat_ws('/', request_id),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM loyalty_requests
    UNION ALL
    SELECT 'deferral_requests', concat_ws('/', request_id),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM deferral_requests
    UNION ALL
    SELECT 'empleado', concat_ws('/', id_emp),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM empleado
    UNION ALL
    SELECT 'paciente', concat_ws('/', pac_run),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM paciente
    UNION ALL
    SELECT 'medico', concat_ws('/', med_run),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM medico
    UNION ALL
    SELECT 'atencion', concat_ws('/', ate_id),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM atencion
    UNION ALL
    SELECT 'pago_atencion', concat_ws('/', ate_id),
           [nullif(cell, '') FOR cell IN [UNPACK(COLUMNS(*)::VARCHAR)]] FROM pago_atencion
), keys AS (
    SELECT table_name, count(*) AS holders, count(DISTINCT content) AS versions
    FROM records
    GROUP BY table_name, row_key
), blanks AS (
    SELECT table_name, sum(empty_rows)::BIGINT AS texts_nulled FROM {{source_cells}} GROUP BY table_name
)
SELECT table_name,
       coalesce(sum(holders), 0)::BIGINT AS rows_read,
       coalesce(sum(holders - versions), 0)::BIGINT AS copies_dropped,
       coalesce(sum(versions) FILTER (versions > 1), 0)::BIGINT AS rows_quarantined,
       count(*) FILTER (versions = 1) AS rows_loaded,
       texts_nulled
FROM blanks
LEFT JOIN keys USING (table_name)
GROUP BY table_name, texts_nulled
