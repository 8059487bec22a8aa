-- Loans per customer and year, up to 31 December at 00:00.
SELECT nro_cliente,
       year(fecha_otorga_cred) AS loan_year,
       count(*) AS loans,
       coalesce(sum(monto_solicitado), 0)::BIGINT AS amount
FROM credito_cliente
WHERE fecha_otorga_cred <= make_timestamp(year(fecha_otorga_cred), 12, 31, 0, 0, 0)
GROUP BY ALL
