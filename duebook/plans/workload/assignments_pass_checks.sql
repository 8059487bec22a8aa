-- Whether the assignments may be published.
SELECT count(*) = 0
FROM {{assigned_doctors}}
WHERE unidad IS NULL OR total_aten_medicas > 99999 OR length(run_medico) > 15 OR length(correo_institucional) > 25
   OR greatest(length(unidad), length(nombre_medico), length(destinacion)) > 50
