-- The points for the columns `amount` and `independent`.
CAST(amount // 100000 * (1200 + CASE WHEN NOT independent THEN 0
                                     WHEN amount < 1000000 THEN 100
                                     WHEN amount <= 3000000 THEN 300
                                     ELSE 550 END) AS BIGINT)
