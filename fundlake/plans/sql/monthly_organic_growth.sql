-- Monthly net flow as a share of the previous month's closing net assets, per fund.
WITH daily AS (
    SELECT * FROM fund_daily
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY informe_id) = 1
), monthly AS (
    SELECT *, CAST(year(dt_comptc) * 100 + month(dt_comptc) AS INTEGER) AS month FROM daily
), months AS (
    SELECT a.cnpj_fundo, a.month, a.net_flow, l.vl_patrim_liq AS closing
    FROM (SELECT cnpj_fundo, month, CAST(SUM(capt_liquida_dia) AS DECIMAL(28, 2)) AS net_flow,
                 MAX(dt_comptc) AS last_date
          FROM monthly GROUP BY 1, 2) a
    JOIN monthly l ON l.cnpj_fundo = a.cnpj_fundo AND l.dt_comptc = a.last_date
), based AS (
    SELECT *, LAG(closing) OVER (PARTITION BY cnpj_fundo ORDER BY month) AS base_net_assets FROM months
), r AS (
    SELECT *, 100 * CAST(net_flow * 100 AS HUGEINT) AS rn, CAST(base_net_assets * 100 AS HUGEINT) AS rd FROM based
)
SELECT cnpj_fundo, month, net_flow, base_net_assets,
       CAST(sign(rn) * sign(rd) * ((2 * abs(rn) * 10000 + abs(rd)) // nullif(2 * abs(rd), 0)) AS DOUBLE) / 10000
           AS organic_growth_pct
FROM r
