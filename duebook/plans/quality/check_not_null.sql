SELECT *, null_rows + empty_rows AS violations, violations = 0 AS passed
FROM {{source_cells}}
