WITH staff AS (SELECT *, DATE '2024-06-15' AS until FROM empleado)
SELECT * FROM {{staff_credentials}}
