WITH issued(kind, holder_id, identifier) AS (
    SELECT 'login', id_emp, nombre_usuario FROM {{employee_credentials}}
    UNION ALL
    SELECT 'email', med_run, correo_institucional FROM {{assigned_doctors}}
)
SELECT *,
       count(*) OVER (PARTITION BY kind, identifier) AS holders,
       row_number() OVER (PARTITION BY kind, identifier ORDER BY holder_id) AS holder_no
FROM issued
QUALIFY holders > 1
