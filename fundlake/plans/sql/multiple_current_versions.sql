-- Funds whose number of current versions is not exactly one.
SELECT cnpj_fundo, CAST(COUNT(*) AS BIGINT) AS versions,
       CAST(COUNT(*) FILTER (WHERE is_current) AS BIGINT) AS current_rows,
       MAX(fund_sk) FILTER (WHERE is_current) AS latest_sk
FROM fund_versions GROUP BY cnpj_fundo
HAVING COUNT(*) FILTER (WHERE is_current) <> 1
