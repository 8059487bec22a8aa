-- Visits per year and doctor id, with the year's peak.
SELECT year(fecha_atencion) AS visit_year, med_run,
       count(*) AS visits,
       max(fecha_atencion) AS last_visit,
       max(count(*)) OVER (PARTITION BY year(fecha_atencion)) AS peak
FROM atencion
WHERE fecha_atencion IS NOT NULL
GROUP BY year(fecha_atencion), med_run
