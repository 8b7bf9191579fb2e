-- Net assets per class from one month's close to the next, split into flows, market and funds that came or went.
WITH daily AS (
    SELECT *, CAST(year(dt_comptc) * 100 + month(dt_comptc) AS INTEGER) AS month FROM fund_daily
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY informe_id) = 1
), months AS (
    SELECT month, LAG(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM daily)
), closes AS (
    SELECT cnpj_fundo, month, dt_comptc, vl_patrim_liq AS assets FROM daily WHERE vl_patrim_liq IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, month ORDER BY dt_comptc DESC) = 1
), earlier AS (
    SELECT m.month, c.cnpj_fundo, c.dt_comptc, c.assets FROM closes c JOIN months m ON m.before = c.month
), later AS (
    SELECT c.* FROM closes c JOIN months m ON m.month = c.month WHERE m.before IS NOT NULL
), pairs AS (
    SELECT coalesce(e.cnpj_fundo, l.cnpj_fundo) AS cnpj_fundo, coalesce(e.month, l.month) AS month,
           e.assets AS opened, l.assets AS closed, e.dt_comptc AS since, l.dt_comptc AS until
    FROM earlier e FULL JOIN later l ON l.cnpj_fundo = e.cnpj_fundo AND l.month = e.month
), flows AS (
    SELECT p.cnpj_fundo, p.month, SUM(d.capt_liquida_dia) AS flow
    FROM pairs p JOIN daily d ON d.cnpj_fundo = p.cnpj_fundo AND d.dt_comptc > p.since AND d.dt_comptc <= p.until
    GROUP BY 1, 2
), classes AS (
    SELECT cnpj_fundo, classe FROM fund_versions WHERE is_current
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo ORDER BY fund_sk DESC) = 1
), sums AS (
    SELECT classe, month, coalesce(SUM(opened), 0) AS opening, coalesce(SUM(closed), 0) AS closing,
           coalesce(SUM(opened) FILTER (closed IS NULL), 0) AS departed,
           coalesce(SUM(closed) FILTER (opened IS NULL), 0) AS entered, coalesce(SUM(flow), 0) AS flow
    FROM pairs LEFT JOIN flows USING (cnpj_fundo, month) LEFT JOIN classes USING (cnpj_fundo)
    GROUP BY 1, 2
)
SELECT classe, month, opening, departed, entered, flow, closing - opening - entered + departed - flow AS market, closing
FROM sums
