SELECT esp_id,
       row_number() OVER (PARTITION BY esp_id ORDER BY sum(monto_multa) DESC, pac_run) AS place,
       pac_run, pac_nombre,
       count(*) AS payments,
       sum(monto_multa)::BIGINT AS fines,
       max(dias_morosidad) AS longest_delay
FROM {{fines_of_year}}
GROUP BY esp_id, pac_run, pac_nombre
HAVING sum(monto_multa) > 0
QUALIFY place <= 10
