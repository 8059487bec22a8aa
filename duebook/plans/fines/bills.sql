-- One row per billed visit.
SELECT ate_id, min(fecha_venc_pago) AS fecha_venc_pago, min(fecha_pago) AS fecha_pago
FROM pago_atencion
GROUP BY ate_id
