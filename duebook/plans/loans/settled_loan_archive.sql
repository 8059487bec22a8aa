SELECT *,
       CASE WHEN bool_and(coalesce(fecha_pago_cuota < TIMESTAMP '2023-01-01' AND saldo_por_pagar = 0, false))
                 OVER (PARTITION BY nro_solic_credito)
            THEN 'archive' ELSE 'live' END AS stored_in
FROM cuota_credito_cliente
