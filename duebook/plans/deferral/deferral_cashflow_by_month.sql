WITH sides AS (
    SELECT *, greatest(coalesce(valor_cuota, 0) - coalesce(monto_pagado, 0), 0) AS owed
    FROM (SELECT *, false AS deferred FROM cuota_credito_cliente
          UNION ALL
          SELECT *, true FROM {{instalment_deferral}})
)
SELECT date_trunc('month', fecha_venc_cuota)::DATE AS due_month,
       count(*) FILTER (NOT deferred) AS rows_before,
       count(*) FILTER (deferred) AS rows_after,
       coalesce(sum(owed) FILTER (NOT deferred), 0)::BIGINT AS open_before,
       coalesce(sum(owed) FILTER (deferred), 0)::BIGINT AS open_after,
       open_after - open_before AS open_change
FROM sides
GROUP BY due_month
