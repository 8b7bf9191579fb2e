-- Per fund and month over one fact per fund and day (smallest id): days, net flow,
-- closing quota and net assets, and the return against the previous month present.
WITH daily AS (
    SELECT * FROM fund_daily
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY informe_id) = 1
), monthly AS (
    SELECT *, CAST(year(dt_comptc) * 100 + month(dt_comptc) AS INTEGER) AS month FROM daily
), months AS (
    SELECT a.cnpj_fundo, a.month, a.days, a.net_flow, a.last_date,
           l.vl_quota AS last_quota, l.vl_patrim_liq AS last_net_assets
    FROM (SELECT cnpj_fundo, month, CAST(COUNT(*) AS BIGINT) AS days,
                 CAST(SUM(capt_liquida_dia) AS DECIMAL(28, 2)) AS net_flow, MAX(dt_comptc) AS last_date
          FROM monthly GROUP BY 1, 2) a
    JOIN monthly l ON l.cnpj_fundo = a.cnpj_fundo AND l.dt_comptc = a.last_date
), based AS (
    SELECT *, LAG(last_quota) OVER (PARTITION BY cnpj_fundo ORDER BY month) AS base FROM months
), ratio AS (
    SELECT *, 100 * (CAST(last_quota * 1000000 AS HUGEINT) - CAST(base * 1000000 AS HUGEINT)) AS rn,
           CAST(base * 1000000 AS HUGEINT) AS rd
    FROM based
)
SELECT cnpj_fundo, month, days, net_flow, last_date, last_quota, last_net_assets,
       CAST(sign(rn) * sign(rd) * ((2 * abs(rn) * 10000 + abs(rd)) // nullif(2 * abs(rd), 0)) AS DOUBLE) / 10000
           AS month_return_pct
FROM ratio
