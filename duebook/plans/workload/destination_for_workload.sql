-- The destination for the columns `unidad` and `visits`.
CASE WHEN lower(unidad) IN ('atención adulto', 'atención ambulatoria')
       OR lower(unidad) IN ('atención urgencia', 'cirugía', 'cirugía plástica', 'traumatología adulto') AND visits < 4
     THEN 'Servicio de Atención Primaria de Urgencia (SAPU)'
     WHEN lower(unidad) = 'psiquiatría y salud mental' THEN 'Centros de Salud Familiar (CESFAM)'
     ELSE 'Hospitales del área de la Salud Pública' END
