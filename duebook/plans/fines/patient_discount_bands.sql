WITH ages AS (
    SELECT pac_run, fecha_nacimiento AS since, DATE '2024-06-15' AS until, {{completed_years}} AS age FROM paciente
)
SELECT pac_run, age,
       count(b.anno_ini) AS bands,
       CASE bands WHEN 1 THEN max(b.anno_ini) END AS anno_ini,
       CASE bands WHEN 0 THEN 0 WHEN 1 THEN max(b.porcentaje_descto) END::DECIMAL(5, 2) AS porcentaje_descto
FROM ages
LEFT JOIN porc_descto_3ra_edad b ON age BETWEEN b.anno_ini AND b.anno_ter
GROUP BY pac_run, age
