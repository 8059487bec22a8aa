WITH calendar AS (
    SELECT codigo AS esp_id,
           unnest(generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-06-15', INTERVAL 1 DAY)) AS instant
    FROM catalogo
    WHERE lista = 'especialidad'
), spells AS (
    SELECT esp_id, fecha_venc_pago AS due, coalesce(fecha_pago, TIMESTAMP '9999-01-01') AS paid
    FROM {{bills}}
    JOIN atencion USING (ate_id)
    WHERE paid > due
)
SELECT c.esp_id,
       instant::DATE AS report_date,
       count(due) AS overdue_bills,
       count(*) FILTER (due <= instant - INTERVAL 90 DAY) AS overdue_90
FROM calendar c
LEFT JOIN spells s ON s.esp_id = c.esp_id AND due < instant AND paid > instant
GROUP BY c.esp_id, instant
