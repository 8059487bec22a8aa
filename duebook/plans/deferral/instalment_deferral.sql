SELECT * FROM {{instalments_after_waivers}}
UNION ALL BY NAME
SELECT * FROM {{appended_instalments}}
