WITH staff AS (SELECT count(*) AS everyone, count(*) FILTER (id_emp BETWEEN 100 AND 320) AS in_range FROM empleado)
SELECT 1::BIGINT AS run_no, everyone AS expected_rows, everyone AS produced_rows, true AS published,
       everyone AS table_rows, CASE WHEN everyone > 0 THEN '052024' END AS table_period
FROM staff
UNION ALL
SELECT 2, everyone, in_range, in_range = everyone, everyone,
       CASE WHEN everyone = 0 THEN NULL WHEN in_range = everyone THEN '062024' ELSE '052024' END
FROM staff
