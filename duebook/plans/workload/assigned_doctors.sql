-- The doctors assigned for 2023.
SELECT *, visits AS total_aten_medicas
FROM {{doctor_years}}
WHERE visit_year = 2023 AND destinacion IS NOT NULL
