WITH workloads AS (
    SELECT d.med_run, d.uni_id, count(a.ate_id) AS visits, count(DISTINCT a.pac_run) AS patients
    FROM {{unit_doctors}} d
    LEFT JOIN (SELECT * FROM atencion WHERE year(fecha_atencion) = 2023) a ON a.med_run = d.med_run
    GROUP BY ALL
)
SELECT *,
       rank() OVER (PARTITION BY uni_id ORDER BY visits DESC) AS unit_rank,
       visits / nullif(sum(visits) OVER (PARTITION BY uni_id), 0) AS unit_share,
       median(visits::DOUBLE) OVER (PARTITION BY uni_id) AS unit_median
FROM workloads
