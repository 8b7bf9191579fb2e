-- Daily net flow and net assets summed per fund class (null is one class).
WITH daily AS (
    SELECT * FROM fund_daily
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY informe_id) = 1
), attrs AS (
    SELECT * FROM fund_versions WHERE is_current
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo ORDER BY fund_sk DESC) = 1
)
SELECT d.dt_comptc, a.classe, CAST(COUNT(*) AS BIGINT) AS funds,
       CAST(SUM(d.capt_liquida_dia) AS DECIMAL(28, 2)) AS net_flow,
       CAST(SUM(d.vl_patrim_liq) AS DECIMAL(28, 2)) AS net_assets
FROM daily d LEFT JOIN attrs a ON a.cnpj_fundo = d.cnpj_fundo
GROUP BY d.dt_comptc, a.classe
