-- Accepted requests taken one by one, each with the last instalment that it finds.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY nro_solic_credito ORDER BY requested_at, request_id) AS turn,
           count(*) OVER (PARTITION BY nro_solic_credito) AS last_turn
    FROM {{assessed_requests}}
    WHERE own_outcome = 'accepted'
), terms AS (
    SELECT nro_solic_credito, turn, last_turn, request_id, rate, waived, new_instalments AS step FROM turns
), chain AS (
    SELECT nro_solic_credito, turn, last_nro_cuota, last_due, last_value FROM turns WHERE turn = 1
    UNION ALL
    SELECT nro_solic_credito, turn + 1, last_nro_cuota + step, {{due_months_later}},
           CASE WHEN step > 0 THEN round(last_value * (1 + rate))::BIGINT ELSE last_value END
    FROM chain
    JOIN terms USING (nro_solic_credito, turn)
)
SELECT * RENAME (step AS new_instalments)
FROM chain
LEFT JOIN terms USING (nro_solic_credito, turn)
