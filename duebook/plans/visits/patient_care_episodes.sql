WITH visits AS (
    SELECT *, lag(fecha_atencion) OVER (PARTITION BY pac_run ORDER BY fecha_atencion, ate_id) AS previous
    FROM atencion
    WHERE pac_run IS NOT NULL AND fecha_atencion IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (previous IS NULL OR fecha_atencion > previous + INTERVAL 30 DAY)
               OVER (PARTITION BY pac_run ORDER BY fecha_atencion, ate_id) AS episode_no
    FROM visits
)
SELECT pac_run, episode_no,
       min(fecha_atencion) AS first_visit,
       max(fecha_atencion) AS last_visit,
       count(*) AS visits,
       count(DISTINCT med_run) AS doctors
FROM numbered
GROUP BY ALL
