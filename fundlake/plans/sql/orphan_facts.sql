-- Stored facts whose fund has no version at all in the dimension.
SELECT informe_id, cnpj_fundo, dt_comptc FROM fund_daily f
WHERE NOT EXISTS (SELECT 1 FROM fund_versions v WHERE v.cnpj_fundo = f.cnpj_fundo)
