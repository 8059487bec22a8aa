WITH loans AS (
    SELECT *, fecha_otorga_cred > TIMESTAMP '2023-12-31' AS missed
    FROM credito_cliente
    JOIN {{members}} USING (nro_cliente)
    WHERE year(fecha_otorga_cred) = 2023
), sums AS (
    SELECT nro_cliente, independent,
           count(*) FILTER (missed) AS missed_loans,
           count(*) FILTER (NOT missed) AS other_loans,
           coalesce(sum(monto_solicitado) FILTER (missed), 0)::BIGINT AS missed_amount,
           coalesce(sum(monto_solicitado) FILTER (NOT missed), 0)::BIGINT AS other_amount
    FROM loans
    GROUP BY ALL
)
SELECT nro_cliente, missed_loans, missed_amount,
       (SELECT {{points_for_amount}} FROM (SELECT other_amount AS amount)) AS points_awarded,
       (SELECT {{points_for_amount}} FROM (SELECT other_amount + missed_amount AS amount)) AS points_full_year,
       missed_loans + other_loans > 1 AND other_loans <= 1 AS loses_waiver
FROM sums
WHERE missed_loans > 0
