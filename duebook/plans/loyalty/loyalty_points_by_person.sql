WITH people AS (
    SELECT group_id, count(*) AS records,
           sum(monto_solic_creditos)::BIGINT AS amount,
           sum(monto_pesos_todosuma)::BIGINT AS points_awarded,
           bool_or(independent) AS independent
    FROM {{loyalty_points}}
    JOIN {{members}} USING (nro_cliente)
    JOIN {{customer_identity_groups}} USING (nro_cliente)
    GROUP BY group_id
    HAVING records > 1
)
SELECT group_id, records, amount, points_awarded, {{points_for_amount}} AS points_pooled
FROM people
