WITH rules(lista, pattern) AS (
    VALUES ('tipo_cliente', '^trabajadores independientes$'),
           ('credito', 'hipotec|consumo|automo'),
           ('especialidad', '^(cirugía general|dermatología|ortopedia y traumatología|inmunología|otorrinolaringología'
                || '|fisiatría|medicina interna|medicina general|psiquiatría adultos|cirugía digestiva|reumatología)$'),
           ('unidad', '^(atención adulto|atención ambulatoria|atención urgencia|cardiología|oncológica|paciente crítico'
                || '|cirugía|cirugía plástica|psiquiatría y salud mental|traumatología adulto)$')
), uses(lista, codigo) AS (
    SELECT 'tipo_cliente', cod_tipo_cliente FROM cliente
    UNION ALL SELECT 'credito', cod_credito FROM credito_cliente
    UNION ALL SELECT 'especialidad', esp_id FROM atencion
    UNION ALL SELECT 'unidad', uni_id FROM medico
), entries AS (
    SELECT codigo, lista, pattern, lower(coalesce(nombre, '')) AS spelled FROM catalogo JOIN rules USING (lista)
)
SELECT codigo, lista,
       regexp_matches(spelled, pattern) AS has_rule,
       NOT has_rule AND regexp_matches(
           trim(translate(regexp_replace(spelled, '[\x{0300}-\x{036F}]', '', 'g'), 'áéíóúüñ', 'aeiouun'), ' '),
           translate(pattern, 'áéíóúüñ', 'aeiouun')) AS near_miss,
       (SELECT count(*) FROM uses u WHERE u.lista = e.lista AND u.codigo = e.codigo) AS rows_using
FROM entries e
