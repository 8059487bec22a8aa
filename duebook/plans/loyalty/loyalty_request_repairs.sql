WITH compact AS (
    SELECT DISTINCT request_id, replace(regexp_replace(run_cliente, '[ .]', '', 'g'), 'k', 'K') AS text
    FROM loyalty_requests
    JOIN {{loyalty_request_outcomes}} USING (request_id)
    WHERE outcome = 'not_found'
), parts AS (
    SELECT request_id,
           CASE WHEN regexp_matches(text, '[-–—]') THEN regexp_split_to_array(text, '[-–—]')
                ELSE [left(text, -1), right(text, 1)] END AS part
    FROM compact
), typed AS (
    SELECT request_id, nullif(part[2], '') AS dv,
           CASE WHEN len(part) = 2 AND regexp_full_match(part[1], '0*[0-9]{1,18}')
                     AND regexp_full_match(part[2], '[0-9K]?') THEN part[1]::BIGINT END AS number
    FROM parts
), judged AS (
    SELECT request_id, number,
           CASE WHEN number IS NULL THEN 'unreadable' WHEN dv <> {{check_character}} THEN 'wrong_dv' END AS fault
    FROM typed
)
SELECT request_id,
       coalesce(fault, CASE count(m.nro_cliente) WHEN 0 THEN 'not_found' WHEN 1 THEN 'repairable'
                                                 ELSE 'ambiguous' END) AS verdict,
       CASE count(m.nro_cliente) WHEN 1 THEN max(m.nro_cliente) END AS nro_cliente,
       CASE count(m.nro_cliente) WHEN 1 THEN max(m.run_cliente) END AS run_cliente
FROM judged
LEFT JOIN {{members}} m ON m.numrun = number AND fault IS NULL
GROUP BY request_id, fault
