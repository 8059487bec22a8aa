SELECT r.request_id,
       count(m.nro_cliente) AS matches,
       CASE count(m.nro_cliente) WHEN 0 THEN 'not_found' WHEN 1 THEN 'accepted' ELSE 'ambiguous' END AS outcome,
       CASE count(m.nro_cliente) WHEN 1 THEN max(m.nro_cliente) END AS nro_cliente
FROM (SELECT DISTINCT * FROM loyalty_requests) r
LEFT JOIN {{members}} m USING (run_cliente)
GROUP BY r.request_id
