WITH observed AS (
    SELECT nro_solic_credito, date_trunc('month', fecha_otorga_cred)::DATE AS vintage,
           unnest(range(date_diff('month', vintage, DATE '2024-06-01'))) AS months_on_book
    FROM credito_cliente
    WHERE fecha_otorga_cred >= TIMESTAMP '2020-01-01'
), judged AS (
    SELECT *,
           EXISTS (FROM {{merged_instalments}} q
                   WHERE q.nro_solic_credito = o.nro_solic_credito
                     AND due + INTERVAL 30 DAY < vintage + to_months(months_on_book::INTEGER + 1)
                     AND (paid IS NULL OR paid > due + INTERVAL 30 DAY)) AS in_default
    FROM observed o
)
SELECT vintage, months_on_book, count(*) AS loans, count(*) FILTER (in_default) AS defaulted, defaulted / loans AS share
FROM judged
GROUP BY vintage, months_on_book
