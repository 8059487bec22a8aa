-- The letters of `appaterno` that `estado_civil` selects.
lower(CASE WHEN estado_civil IN ('CASADO', 'ACUERDO') THEN concat(left(appaterno, 2))
           WHEN estado_civil IN ('SOLTERO', 'DIVORCIADO') THEN concat(left(appaterno, 1), right(appaterno, 1))
           WHEN estado_civil = 'VIUDO' THEN if(length(appaterno) >= 3, left(right(appaterno, 3), 2), '')
           ELSE if(length(appaterno) >= 2, right(appaterno, 2), '') END)
