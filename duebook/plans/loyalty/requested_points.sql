-- Each customer with an accepted request, scored on the year before their latest one.
WITH asked AS (
    SELECT o.nro_cliente, count(DISTINCT request_id) AS requests, max(r.requested_at) AS last_requested_at
    FROM {{loyalty_request_outcomes}} o
    JOIN loyalty_requests r USING (request_id)
    WHERE o.outcome = 'accepted'
    GROUP BY o.nro_cliente
), borrowed AS (
    SELECT m.*, a.requests, a.last_requested_at, coalesce(b.amount, 0) AS amount
    FROM asked a
    JOIN {{members}} m USING (nro_cliente)
    LEFT JOIN {{yearly_borrowing}} b ON b.nro_cliente = m.nro_cliente AND b.loan_year = year(a.last_requested_at) - 1
)
SELECT *, amount AS monto_solic_creditos, {{points_for_amount}} AS monto_pesos_todosuma
FROM borrowed
