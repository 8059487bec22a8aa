SELECT CASE WHEN esp_id IS NULL AND pay_month IS NULL THEN 'total'
            WHEN esp_id IS NULL THEN 'month'
            WHEN pay_month IS NULL THEN 'specialty'
            ELSE 'detail' END AS level,
       esp_id, pay_month,
       count(*) AS payments,
       count(DISTINCT pac_run) AS patients,
       sum(dias_morosidad)::BIGINT AS days_late,
       coalesce(sum(monto_multa), 0)::BIGINT AS fines,
       coalesce(sum(dias_morosidad * daily_rate - monto_multa), 0)::BIGINT AS discount_given
FROM (SELECT *, month(fecha_pago) AS pay_month FROM {{fines_of_year}})
GROUP BY CUBE (esp_id, pay_month)
HAVING count(*) > 0
