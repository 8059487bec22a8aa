-- The column `text` in lower case, without accents and outer spaces.
trim(translate(regexp_replace(lower(text), '[\x{0300}-\x{036F}]', '', 'g'), 'áéíóúüñ', 'aeiouun'), ' ')
