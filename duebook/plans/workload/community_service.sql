SELECT row_number() OVER (ORDER BY unidad, apaterno, med_run) AS id_med_scomun,
       unidad, run_medico, nombre_medico, correo_institucional, total_aten_medicas, destinacion
FROM {{assigned_doctors}}
