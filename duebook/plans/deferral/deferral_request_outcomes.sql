SELECT request_id, nro_solic_credito, outcome,
       CASE outcome WHEN 'accepted' THEN rate END AS rate,
       CASE outcome WHEN 'accepted' THEN new_instalments END AS new_instalments,
       CASE outcome WHEN 'accepted' THEN prior_year_loans END AS prior_year_loans,
       CASE outcome WHEN 'accepted' THEN waived END AS waived
FROM {{assessed_requests}}
