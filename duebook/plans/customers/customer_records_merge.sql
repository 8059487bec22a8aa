WITH records AS (
    SELECT nro_cliente,
           first_value(nro_cliente) OVER (
               PARTITION BY group_id ORDER BY codigo IS NULL, fault IS NOT NULL, nro_cliente
           ) AS survivor
    FROM cliente
    JOIN {{customer_identity_groups}} USING (nro_cliente)
    LEFT JOIN catalogo ON lista = 'tipo_cliente' AND codigo = cod_tipo_cliente
    LEFT JOIN {{check_national_ids}} ON table_name = 'cliente' AND row_id = nro_cliente
), merged AS (
    SELECT survivor, count(*) AS records FROM records GROUP BY ALL
), lent AS (
    SELECT survivor, count(*) AS loans, sum(monto_solicitado) AS amount
    FROM records JOIN credito_cliente USING (nro_cliente) GROUP BY ALL
), asked AS (
    SELECT survivor, count(DISTINCT request_id) AS requests
    FROM records JOIN deferral_requests USING (nro_cliente) GROUP BY ALL
)
SELECT nro_cliente, numrun, records, coalesce(loans, 0) AS loans, coalesce(amount, 0)::BIGINT AS amount,
       coalesce(requests, 0) AS requests
FROM merged
LEFT JOIN lent USING (survivor)
LEFT JOIN asked USING (survivor)
JOIN cliente ON nro_cliente = survivor
