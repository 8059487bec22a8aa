WITH marked AS (
    SELECT *, nro_cuota = max(nro_cuota) OVER (PARTITION BY nro_solic_credito) AS is_last
    FROM cuota_credito_cliente
)
SELECT nro_solic_credito,
       max(nro_cuota) AS nro_cuota,
       count(*) FILTER (is_last) AS holders,
       CASE holders WHEN 1 THEN max(fecha_venc_cuota) FILTER (is_last) END AS fecha_venc_cuota,
       CASE holders WHEN 1 THEN max(valor_cuota) FILTER (is_last) END AS valor_cuota,
       max(marked.fecha_venc_cuota) AS latest_due
FROM marked
GROUP BY nro_solic_credito
