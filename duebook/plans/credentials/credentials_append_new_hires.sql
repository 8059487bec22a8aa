WITH staff AS (
    SELECT *, if(fecha_contrato < TIMESTAMP '2023-06-15', DATE '2023-06-15', DATE '2024-06-15') AS until
    FROM empleado
)
SELECT * FROM {{staff_credentials}}
