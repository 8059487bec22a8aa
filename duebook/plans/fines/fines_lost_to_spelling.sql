WITH unfined AS (
    SELECT *, {{plain_spelling}} AS plain
    FROM (SELECT *, especialidad_atencion AS text FROM {{all_fines}} WHERE daily_rate = 0)
), tariff AS (
    SELECT {{plain_spelling}} AS plain, daily_rate::BIGINT AS intended_rate
    FROM (SELECT *, specialty AS text FROM {{daily_rates}})
)
SELECT year(fecha_pago) AS report_year, esp_id, especialidad_atencion, intended_rate,
       count(*) AS payments,
       sum(dias_morosidad)::BIGINT AS days_late,
       coalesce(sum(round(dias_morosidad * intended_rate * (100 - discount) * 0.01)), 0)::BIGINT AS lost
FROM unfined
JOIN tariff USING (plain)
GROUP BY ALL
