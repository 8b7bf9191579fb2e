-- One stored fact per fund and day: the row with the smallest surrogate id.
SELECT * FROM fund_daily
QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY informe_id) = 1
