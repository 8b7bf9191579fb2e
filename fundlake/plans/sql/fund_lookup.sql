-- Stored facts of four funds (ids normalised) from 2024-01-01 on.
SELECT * FROM fund_daily
WHERE cnpj_fundo IN ('98765432000195', '00000745000153', '10011690000137', '00000812000138')
  AND dt_comptc >= DATE '2024-01-01'
