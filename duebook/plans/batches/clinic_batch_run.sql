SELECT 'fines' AS job, 2023::BIGINT AS report_year, count(*) AS produced_rows,
       coalesce(sum(monto_multa), 0)::BIGINT AS total, NULL::BIGINT AS peak_visits, true AS published
FROM {{fines_of_year}}
UNION ALL
SELECT 'assignments', 2023, count(*), coalesce(sum(total_aten_medicas), 0)::BIGINT,
       (SELECT coalesce(max(visits), 0) FROM {{yearly_workloads}} WHERE visit_year = 2023),
       {{assignments_pass_checks}}
FROM {{assigned_doctors}}
