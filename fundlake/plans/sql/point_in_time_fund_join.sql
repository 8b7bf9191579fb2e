-- Every fact with the fund version valid on its report date (greatest key when several).
SELECT f.informe_id, f.cnpj_fundo, f.dt_comptc,
       MAX(v.fund_sk) AS fund_sk,
       arg_max(v.denom_social, v.fund_sk) AS denom_social
FROM fund_daily f
LEFT JOIN fund_versions v
  ON v.cnpj_fundo = f.cnpj_fundo AND v.valid_from <= f.dt_comptc
 AND (v.valid_to IS NULL OR f.dt_comptc <= v.valid_to)
GROUP BY f.informe_id, f.cnpj_fundo, f.dt_comptc
