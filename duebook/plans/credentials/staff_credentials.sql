-- The credentials of `staff`: employees with the process date in the column `until`.
SELECT id_emp, numrun_emp,
       nullif(dvrun_emp, '') AS dvrun_emp,
       nullif(nombre_empleado, '') AS nombre_empleado,
       concat(lower(left(estado_civil, 1)), lower(left(nombre_empleado, 3)), nullif(length(nombre_empleado), 0),
              '*', sueldo_base % 10, dvrun_emp, served, CASE WHEN served < 10 THEN 'X' END) AS nombre_usuario,
       concat(substr(numrun_emp::VARCHAR, 3, 1), year(fecha_nacimiento) + 2,
              lpad(((sueldo_base - 1) % 1000)::VARCHAR, 3, '0'), {{password_letters}},
              id_emp, strftime(until, '%m%Y')) AS clave_usuario
FROM (SELECT *, fecha_contrato AS since, {{completed_years}} AS served FROM staff)
