-- Month-end net assets and fund counts per administrator (null is one value).
WITH daily AS (
    SELECT * FROM fund_daily
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY informe_id) = 1
), closing AS (
    SELECT cnpj_fundo, CAST(year(dt_comptc) * 100 + month(dt_comptc) AS INTEGER) AS month, vl_patrim_liq
    FROM daily
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, year(dt_comptc), month(dt_comptc) ORDER BY dt_comptc DESC) = 1
), attrs AS (
    SELECT * FROM fund_versions WHERE is_current
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo ORDER BY fund_sk DESC) = 1
)
SELECT a.admin, c.month, CAST(COUNT(*) AS BIGINT) AS funds,
       CAST(SUM(c.vl_patrim_liq) AS DECIMAL(28, 2)) AS net_assets
FROM closing c LEFT JOIN attrs a ON a.cnpj_fundo = c.cnpj_fundo
GROUP BY a.admin, c.month
