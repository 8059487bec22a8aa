WITH counts AS {{yearly_workloads}},
years AS (
    SELECT visit_year, sum(c.visits)::BIGINT AS visits, peak,
           count(*) FILTER (c.visits = peak) AS peak_holders,
           coalesce(max(c.visits) FILTER (med_run IN (SELECT med_run FROM medico)), 0) AS known_peak
    FROM counts c
    GROUP BY visit_year, peak
)
SELECT y.*,
       count(d.med_run) FILTER (coalesce(c.visits, 0) < y.peak) AS doctors_below,
       count(d.med_run) FILTER (c.visits IS NULL) AS doctors_idle
FROM years y
LEFT JOIN {{unit_doctors}} d ON true
LEFT JOIN counts c ON c.visit_year = y.visit_year AND c.med_run = d.med_run
GROUP BY ALL
