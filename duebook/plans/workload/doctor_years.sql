-- Every doctor of a known unit in 2022 and in 2023, with a destination if below that year's peak.
WITH counts AS {{yearly_workloads}},
workloads AS (
    SELECT d.*, y.visit_year, coalesce(c.visits, 0) AS visits,
           (SELECT max(peak) FROM counts WHERE counts.visit_year = y.visit_year) AS peak
    FROM {{unit_doctors}} d
    JOIN (VALUES (2022), (2023)) y(visit_year) ON true
    LEFT JOIN counts c ON c.med_run = d.med_run AND c.visit_year = y.visit_year
)
SELECT *, CASE WHEN visits < peak THEN {{destination_for_workload}} END AS destinacion
FROM workloads
