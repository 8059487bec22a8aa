SELECT nro_cliente, requests, last_requested_at, monto_solic_creditos, monto_pesos_todosuma
FROM {{requested_points}}
