WITH judged AS (
    SELECT g.ate_id,
           CASE WHEN fecha_pago IS NULL THEN 'unpaid'
                WHEN fecha_venc_pago IS NULL THEN 'no_due_date'
                WHEN fecha_pago <= fecha_venc_pago THEN 'on_time'
                WHEN year(fecha_pago) <> 2023 THEN 'other_year'
                WHEN a.ate_id IS NULL THEN 'no_visit'
                WHEN p.pac_run IS NULL THEN 'no_patient'
                WHEN e.esp_id IS NULL THEN 'no_specialty'
                ELSE 'fined' END AS outcome
    FROM pago_atencion g
    LEFT JOIN atencion a ON a.ate_id = g.ate_id
    LEFT JOIN paciente p ON p.pac_run = a.pac_run
    LEFT JOIN {{specialty_rates}} e ON e.esp_id = a.esp_id
)
SELECT outcome, count(ate_id) AS payment_rows, count(DISTINCT ate_id) AS visits
FROM unnest(['unpaid', 'no_due_date', 'on_time', 'other_year', 'no_visit', 'no_patient', 'no_specialty', 'fined'])
     AS outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
