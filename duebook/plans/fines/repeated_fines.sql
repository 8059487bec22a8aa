SELECT ate_id, pac_run,
       count(*) AS fined_rows,
       coalesce(sum(monto_multa), 0)::BIGINT AS charged,
       coalesce(sum(monto_multa) FILTER (place > 1), 0)::BIGINT AS refund
FROM (SELECT *, row_number() OVER (PARTITION BY ate_id ORDER BY monto_multa NULLS LAST) AS place FROM {{all_fines}})
GROUP BY ate_id, pac_run
HAVING fined_rows > 1
