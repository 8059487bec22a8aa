SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT content) AS versions
FROM (SELECT 'cuota_credito_cliente' AS table_name, concat(nro_solic_credito, '/', nro_cuota) AS key_text,
             t::VARCHAR AS content
      FROM cuota_credito_cliente t
      UNION ALL SELECT 'pago_atencion', ate_id::VARCHAR, t::VARCHAR FROM pago_atencion t
      UNION ALL SELECT 'loyalty_requests', request_id::VARCHAR, t::VARCHAR FROM loyalty_requests t
      UNION ALL SELECT 'deferral_requests', request_id::VARCHAR, t::VARCHAR FROM deferral_requests t)
GROUP BY ALL
HAVING count(*) > 1
