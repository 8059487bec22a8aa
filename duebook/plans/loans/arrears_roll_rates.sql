WITH states AS (
    SELECT nro_solic_credito, instant,
           CASE WHEN min(due) >= instant THEN 'current'
                WHEN date_sub('day', min(due), instant) <= 30 THEN '0-30'
                WHEN date_sub('day', min(due), instant) <= 60 THEN '31-60'
                WHEN date_sub('day', min(due), instant) <= 90 THEN '61-90'
                ELSE 'over_90' END AS state
    FROM credito_cliente
    JOIN {{merged_instalments}} USING (nro_solic_credito)
    JOIN generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2024-06-01', INTERVAL 1 MONTH) months(instant)
      ON fecha_otorga_cred < instant
    WHERE due IS NOT NULL AND (paid IS NULL OR paid >= instant)
    GROUP BY nro_solic_credito, instant
), moves AS (
    SELECT f.instant::DATE AS month_start, f.state AS from_state, coalesce(t.state, 'closed') AS to_state,
           count(*) AS loans
    FROM states f
    LEFT JOIN states t ON t.nro_solic_credito = f.nro_solic_credito AND t.instant = f.instant + INTERVAL 1 MONTH
    WHERE f.instant < TIMESTAMP '2024-06-01'
    GROUP BY ALL
)
SELECT *, loans / sum(loans) OVER (PARTITION BY month_start, from_state) AS share
FROM moves
