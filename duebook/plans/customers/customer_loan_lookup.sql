WITH matched AS (
    SELECT run_cliente, count(nro_cliente) AS matches, CASE WHEN matches = 1 THEN min(nro_cliente) END AS customer
    FROM (SELECT DISTINCT run_cliente FROM loyalty_requests WHERE run_cliente <> '')
    LEFT JOIN {{members}} USING (run_cliente)
    GROUP BY run_cliente
), closing AS (
    SELECT nro_solic_credito, nro_cuota, count(*) AS holders, max(fecha_venc_cuota) AS due, max(valor_cuota) AS amount
    FROM cuota_credito_cliente
    GROUP BY nro_solic_credito, nro_cuota
    QUALIFY nro_cuota = max(nro_cuota) OVER (PARTITION BY nro_solic_credito)
)
SELECT run_cliente,
       CASE WHEN matches = 0 THEN 'not_found'
            WHEN matches > 1 THEN 'ambiguous'
            WHEN nro_solic_credito IS NULL THEN 'no_loans'
            WHEN holders IS NULL THEN 'no_instalments'
            WHEN holders > 1 THEN 'ambiguous_instalment'
            ELSE 'found' END AS outcome,
       customer AS nro_cliente, nro_solic_credito, nro_cuota,
       CASE WHEN holders = 1 THEN due END AS fecha_venc_cuota,
       CASE WHEN holders = 1 THEN amount END AS valor_cuota
FROM matched
LEFT JOIN credito_cliente l ON l.nro_cliente = customer
LEFT JOIN closing USING (nro_solic_credito)
