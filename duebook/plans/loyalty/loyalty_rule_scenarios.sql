WITH scenarios(scenario, lower_bound, upper_bound, base, extras) AS (
    VALUES ('current', 1000000, 3000000, 1200, [0, 100, 300, 550]),
           ('wide', 2000000, 6000000, 1200, [0, 100, 300, 550]),
           ('steep', 1000000, 3000000, 1100, [0, 100, 450, 900])
), priced AS (
    SELECT scenario,
           monto_pesos_todosuma AS today,
           CASE WHEN lower(tipo_cliente) IS DISTINCT FROM 'trabajadores independientes' THEN 0
                WHEN monto_solic_creditos < lower_bound THEN 1
                WHEN monto_solic_creditos <= upper_bound THEN 2
                ELSE 3 END::BIGINT AS tier,
           monto_solic_creditos // 100000 * (base + extras[tier + 1]) AS earned
    FROM {{loyalty_points}}, scenarios
)
SELECT scenario, tier,
       count(*) AS customers,
       sum(earned)::BIGINT AS points,
       count(*) FILTER (earned > today) AS gainers,
       count(*) FILTER (earned < today) AS losers
FROM priced
GROUP BY ALL
