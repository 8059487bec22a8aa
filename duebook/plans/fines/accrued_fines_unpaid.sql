WITH late AS (
    SELECT b.ate_id, b.fecha_venc_pago, TIMESTAMP '2024-06-15' AS fecha_pago
    FROM {{bills}} b
    WHERE b.fecha_pago IS NULL AND b.fecha_venc_pago < TIMESTAMP '2024-06-15'
)
SELECT ate_id, pac_run, esp_id, fecha_venc_pago, dias_morosidad, monto_multa
FROM {{priced_delays}}
