SELECT nro_cliente, loan_year, amount, loans > 1 AS waiver_eligible, points
FROM {{loyalty_points_backfill}}
