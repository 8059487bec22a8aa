-- Customers of a known type, with their id and name as printed.
SELECT c.nro_cliente, c.numrun,
       concat(c.numrun, '-', c.dvrun) AS run_cliente,
       nullif(rtrim(concat(c.pnombre, ' ', c.snombre, ' ', c.appaterno, ' ', c.apmaterno), ' '), '') AS nombre_cliente,
       c.cod_tipo_cliente,
       nullif(t.nombre, '') AS tipo_cliente,
       coalesce(lower(t.nombre) = 'trabajadores independientes', false) AS independent
FROM cliente c
JOIN catalogo t ON t.lista = 'tipo_cliente' AND t.codigo = c.cod_tipo_cliente
