-- The instalments that a batch adds.
WITH steps AS (
    SELECT *, unnest(range(1, new_instalments + 1)) AS step
    FROM {{assessed_requests}}
    WHERE outcome = 'accepted'
)
SELECT nro_solic_credito,
       last_nro_cuota + step AS nro_cuota,
       {{due_months_later}} AS fecha_venc_cuota,
       round(last_value * (1 + rate))::BIGINT AS valor_cuota
FROM steps
