WITH added AS (
    SELECT nro_solic_credito, count(*) AS added_rows, sum(valor_cuota) AS amount
    FROM {{appended_instalments}}
    GROUP BY ALL
)
SELECT cod_credito,
       count(*) AS requests,
       coalesce(sum(added_rows), 0)::BIGINT AS new_instalments,
       coalesce(sum(amount), 0)::BIGINT AS added_amount,
       coalesce(sum(amount - added_rows * last_value), 0)::BIGINT AS interest,
       count(w.nro_cuota) AS waivers,
       coalesce(sum(w.forgiven), 0)::BIGINT AS forgiven
FROM {{assessed_requests}}
LEFT JOIN added USING (nro_solic_credito)
LEFT JOIN {{instalment_waiver_audit}} w USING (nro_solic_credito)
WHERE outcome = 'accepted'
GROUP BY cod_credito
