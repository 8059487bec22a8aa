WITH links(link, used, known) AS (
    SELECT 'credito_cliente.nro_cliente', list(nro_cliente), 'cliente' FROM credito_cliente
    UNION ALL SELECT 'deferral_requests.nro_cliente', list(nro_cliente), 'cliente' FROM deferral_requests
    UNION ALL SELECT 'cuota_credito_cliente.nro_solic_credito', list(nro_solic_credito), 'credito_cliente'
              FROM cuota_credito_cliente
    UNION ALL SELECT 'deferral_requests.nro_solic_credito', list(nro_solic_credito), 'credito_cliente'
              FROM deferral_requests
    UNION ALL SELECT 'atencion.pac_run', list(pac_run), 'paciente' FROM atencion
    UNION ALL SELECT 'atencion.med_run', list(med_run), 'medico' FROM atencion
    UNION ALL SELECT 'pago_atencion.ate_id', list(ate_id), 'atencion' FROM pago_atencion
    UNION ALL SELECT 'cliente.cod_tipo_cliente', list(cod_tipo_cliente), 'list tipo_cliente' FROM cliente
    UNION ALL SELECT 'credito_cliente.cod_credito', list(cod_credito), 'list credito' FROM credito_cliente
    UNION ALL SELECT 'atencion.esp_id', list(esp_id), 'list especialidad' FROM atencion
    UNION ALL SELECT 'medico.uni_id', list(uni_id), 'list unidad' FROM medico
), targets(known, id) AS (
    SELECT 'cliente', nro_cliente FROM cliente
    UNION ALL SELECT 'credito_cliente', nro_solic_credito FROM credito_cliente
    UNION ALL SELECT 'paciente', pac_run FROM paciente
    UNION ALL SELECT 'medico', med_run FROM medico
    UNION ALL SELECT 'atencion', ate_id FROM atencion
    UNION ALL SELECT 'list ' || lista, codigo FROM catalogo
), dangling AS (
    SELECT link, count(id) AS dangling_rows, count(DISTINCT id) AS dangling_values
    FROM (SELECT link, known, unnest(used) AS id FROM links) ANTI JOIN targets USING (known, id)
    GROUP BY link
)
SELECT link,
       coalesce(length(used), 0) AS total_rows,
       total_rows - coalesce(list_count(used), 0) AS null_rows,
       coalesce(dangling_rows, 0) AS dangling_rows,
       coalesce(dangling_values, 0) AS dangling_values
FROM links
LEFT JOIN dangling USING (link)
