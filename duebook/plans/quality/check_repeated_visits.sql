WITH entered AS (
    SELECT ate_id, min(ate_id) OVER same_visit AS original_ate_id, pac_run, fecha_atencion,
           count(*) OVER same_visit AS entries
    FROM atencion
    WHERE pac_run IS NOT NULL AND fecha_atencion IS NOT NULL
    WINDOW same_visit AS (PARTITION BY pac_run, fecha_atencion, med_run, esp_id)
)
SELECT *,
       ate_id IN (SELECT ate_id FROM pago_atencion)
           AND original_ate_id IN (SELECT ate_id FROM pago_atencion) AS billed_twice
FROM entered
WHERE ate_id <> original_ate_id
