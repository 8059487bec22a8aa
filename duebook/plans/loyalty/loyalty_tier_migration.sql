WITH borrowed AS (
    SELECT m.*, y.loan_year, coalesce(b.amount, 0) AS amount
    FROM {{members}} m
    JOIN (VALUES (2022), (2023)) y(loan_year) ON true
    LEFT JOIN {{yearly_borrowing}} b ON b.nro_cliente = m.nro_cliente AND b.loan_year = y.loan_year
), scored AS (
    SELECT *,
           CASE WHEN amount <= 0 THEN 0 WHEN amount < 1000000 THEN 1 WHEN amount <= 3000000 THEN 2 ELSE 3 END AS tier,
           {{points_for_amount}} AS points
    FROM borrowed
)
SELECT b.cod_tipo_cliente,
       b.tier::BIGINT AS tier_before,
       a.tier::BIGINT AS tier_after,
       count(*) AS customers,
       sum(b.points)::BIGINT AS points_before,
       sum(a.points)::BIGINT AS points_after
FROM scored b
JOIN scored a ON a.nro_cliente = b.nro_cliente AND a.loan_year = b.loan_year + 1
GROUP BY ALL
