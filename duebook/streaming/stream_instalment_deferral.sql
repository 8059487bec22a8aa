SELECT nro_solic_credito,
       turn - 1 AS requests,
       (sum(r.new_instalments) OVER (PARTITION BY nro_solic_credito))::BIGINT AS new_instalments,
       last_nro_cuota, last_due, last_value
FROM {{replayed_requests}} r
QUALIFY request_id IS NULL
