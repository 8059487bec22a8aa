WITH borrowed AS (
    SELECT m.*, coalesce(b.amount, 0) AS amount
    FROM {{members}} m
    LEFT JOIN {{yearly_borrowing}} b ON b.nro_cliente = m.nro_cliente AND b.loan_year = 2023
)
SELECT nro_cliente, run_cliente, nombre_cliente, tipo_cliente,
       amount AS monto_solic_creditos,
       {{points_for_amount}} AS monto_pesos_todosuma
FROM borrowed
