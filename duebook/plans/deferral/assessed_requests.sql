-- Each request with its terms, its outcome in a batch, and its outcome when taken on its own.
WITH requests AS (
    SELECT *, count(*) OVER (PARTITION BY nro_solic_credito) AS rivals
    FROM (SELECT DISTINCT * FROM deferral_requests)
), loans AS (
    SELECT l.*, p.nombre AS product
    FROM credito_cliente l
    JOIN catalogo p ON p.lista = 'credito' AND p.codigo = l.cod_credito
)
SELECT r.*, l.cod_credito,
       CASE WHEN l.nro_solic_credito IS NULL THEN 'not_found'
            WHEN e.holders IS NULL THEN 'no_instalments'
            WHEN e.holders > 1 THEN 'ambiguous'
            WHEN r.cant_postergar IS NULL THEN 'null_count'
            ELSE 'accepted' END AS own_outcome,
       CASE WHEN own_outcome = 'accepted' AND rivals > 1 THEN 'duplicate_request' ELSE own_outcome END AS outcome,
       {{rate_for_request}} AS rate,
       greatest(r.cant_postergar, 0) AS new_instalments,
       coalesce(b.loans, 0) AS prior_year_loans,
       prior_year_loans > 1 AS waived,
       e.nro_cuota AS last_nro_cuota,
       e.fecha_venc_cuota AS last_due,
       e.valor_cuota AS last_value
FROM requests r
LEFT JOIN loans l ON l.nro_solic_credito = r.nro_solic_credito AND l.nro_cliente = r.nro_cliente
LEFT JOIN {{last_instalment_per_loan}} e ON e.nro_solic_credito = r.nro_solic_credito
LEFT JOIN {{yearly_borrowing}} b ON b.nro_cliente = r.nro_cliente AND b.loan_year = 2023
