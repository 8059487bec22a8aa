SELECT a.ate_id, a.fecha_atencion, p.fecha_pago, date_sub('day', a.fecha_atencion, p.fecha_pago) AS days_to_pay
FROM atencion a
LEFT JOIN (SELECT DISTINCT ate_id, fecha_pago FROM pago_atencion) p
       ON p.ate_id = a.ate_id AND p.fecha_pago BETWEEN a.fecha_atencion AND a.fecha_atencion + INTERVAL 90 DAY
WHERE p.ate_id IS NOT NULL OR a.fecha_atencion + INTERVAL 90 DAY < TIMESTAMP '2024-06-15'
