-- Each specialty with its fine per day.
SELECT codigo AS esp_id, nullif(nombre, '') AS especialidad_atencion, coalesce(daily_rate, 0)::BIGINT AS daily_rate
FROM catalogo
LEFT JOIN {{daily_rates}} ON lower(specialty) = lower(nombre)
WHERE lista = 'especialidad'
