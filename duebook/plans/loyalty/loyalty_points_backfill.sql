WITH history AS (
    SELECT nro_cliente, loan_year, loans, amount, {{points_for_amount}} AS points
    FROM {{yearly_borrowing}}
    JOIN {{members}} USING (nro_cliente)
)
SELECT *, (sum(points) OVER (PARTITION BY nro_cliente ORDER BY loan_year))::BIGINT AS points_to_date
FROM history
