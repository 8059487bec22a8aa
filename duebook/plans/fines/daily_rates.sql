-- The fine per day for each specialty that has one.
SELECT * FROM (VALUES
    ('Cirugía General', 1200), ('Dermatología', 1200),
    ('Ortopedia y Traumatología', 1300),
    ('Inmunología', 1700), ('Otorrinolaringología', 1700),
    ('Fisiatría', 1900), ('Medicina Interna', 1900),
    ('Medicina General', 1100),
    ('Psiquiatría Adultos', 2000),
    ('Cirugía Digestiva', 2300), ('Reumatología', 2300)
) tariff(specialty, daily_rate)
