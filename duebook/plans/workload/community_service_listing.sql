SELECT * EXCLUDE (id_med_scomun)
FROM {{community_service}}
WHERE {{assignments_pass_checks}}
ORDER BY unidad, nombre_medico
