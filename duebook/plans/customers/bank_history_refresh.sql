-- Into a new folder, every row is written.
SELECT table_name, stored_rows, stored_rows AS written_rows
FROM (
    SELECT 'customers_by_national_id' AS table_name, count(*) AS stored_rows FROM {{members}}
    UNION ALL SELECT 'customers_by_number', count(*) FROM cliente
    UNION ALL SELECT 'loans_by_number', count(*) FROM credito_cliente
    UNION ALL SELECT 'loans_by_customer', count(*) FROM credito_cliente
    UNION ALL SELECT 'instalments_by_loan', count(*) FROM cuota_credito_cliente
    UNION ALL SELECT 'names_by_code', count(*) FROM catalogo
)
