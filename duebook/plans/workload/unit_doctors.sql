-- Doctors of a known unit, with their id, name and mail address as printed.
SELECT m.* REPLACE (nullif(apaterno, '') AS apaterno),
       nullif(u.nombre, '') AS unidad,
       concat(med_run, '-', dv_run) AS run_medico,
       concat(pnombre, ' ', snombre, ' ', apaterno, ' ', amaterno) AS nombre_medico,
       concat(upper(left(u.nombre, 2)), lower(left(right(apaterno, 3), 2)),
              CASE WHEN telefono IS NULL THEN '0000000'
                   WHEN length(telefono::VARCHAR) >= 7 THEN right(telefono::VARCHAR, 7) END,
              '@medicocktk.cl') AS correo_institucional
FROM medico m
JOIN catalogo u ON u.lista = 'unidad' AND u.codigo = m.uni_id
