-- Each fund's latest stored report with the name and class of its current version
-- with the greatest surrogate key.
WITH daily AS (
    SELECT * FROM fund_daily
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY informe_id) = 1
), latest AS (
    SELECT * FROM daily QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc DESC) = 1
), attrs AS (
    SELECT * FROM fund_versions WHERE is_current
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo ORDER BY fund_sk DESC) = 1
)
SELECT l.cnpj_fundo, l.dt_comptc, l.vl_quota, l.vl_patrim_liq, l.nr_cotst, a.denom_social, a.classe
FROM latest l LEFT JOIN attrs a ON a.cnpj_fundo = l.cnpj_fundo
