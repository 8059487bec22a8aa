WITH outcomes AS (
    SELECT 'loyalty' AS job, count(*) AS requests, count(*) FILTER (outcome = 'accepted') AS accepted
    FROM {{loyalty_request_outcomes}}
    UNION ALL
    SELECT 'deferral', count(*), count(*) FILTER (outcome = 'accepted') FROM {{assessed_requests}}
), stored AS (
    SELECT 'loyalty' AS job, count(*) AS table_rows, sum(monto_pesos_todosuma) AS amount FROM {{loyalty_points_upsert}}
    UNION ALL
    SELECT 'deferral', count(*), sum(valor_cuota) FROM {{instalment_deferral}}
)
SELECT job, requests, accepted, requests - accepted AS rejected, table_rows, coalesce(amount, 0)::BIGINT AS total_amount
FROM outcomes
JOIN stored USING (job)
