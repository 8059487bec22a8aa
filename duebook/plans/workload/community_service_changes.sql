WITH runs AS {{doctor_years}}
SELECT b.med_run,
       CASE WHEN b.destinacion IS NULL THEN 'added'
            WHEN a.destinacion IS NULL THEN 'removed'
            ELSE 'moved' END AS change_type,
       b.visits AS visits_before,
       a.visits AS visits_after,
       b.destinacion AS destination_before,
       a.destinacion AS destination_after
FROM runs b
JOIN runs a ON a.med_run = b.med_run AND a.visit_year = b.visit_year + 1
WHERE a.destinacion IS DISTINCT FROM b.destinacion
