WITH requests AS (
    SELECT DISTINCT request_id, nro_cliente, requested_at FROM deferral_requests
), held AS (
    SELECT * FROM requests JOIN credito_cliente USING (nro_cliente) WHERE fecha_otorga_cred < requested_at
), borrowed AS (
    SELECT request_id, count(*) AS loans,
           sum(monto_solicitado) FILTER (fecha_otorga_cred >= requested_at - INTERVAL 365 DAY) AS recent,
           max((fecha_otorga_cred, nro_solic_credito))[2] AS latest_loan
    FROM held GROUP BY request_id
), overdue AS (
    SELECT request_id, count(*) AS instalments, sum(valor_cuota) AS amount
    FROM held JOIN {{merged_instalments}} USING (nro_solic_credito)
    WHERE due < requested_at AND (paid IS NULL OR paid >= requested_at)
    GROUP BY request_id
)
SELECT request_id, nro_cliente, requested_at, coalesce(loans, 0) AS loans,
       coalesce(recent, 0)::BIGINT AS recent_amount, latest_loan,
       coalesce(instalments, 0) AS overdue_instalments, coalesce(amount, 0)::BIGINT AS overdue_amount
FROM requests LEFT JOIN borrowed USING (request_id) LEFT JOIN overdue USING (request_id)
