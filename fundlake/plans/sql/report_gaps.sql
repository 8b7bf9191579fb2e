-- Consecutive report dates of a fund with market days (dates of any fund) between them.
WITH market AS (
    SELECT dt_comptc, ROW_NUMBER() OVER (ORDER BY dt_comptc) AS idx FROM (SELECT DISTINCT dt_comptc FROM fund_daily)
), fund_days AS (
    SELECT cnpj_fundo, dt_comptc,
           LAG(dt_comptc) OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc) AS prev_date
    FROM (SELECT DISTINCT cnpj_fundo, dt_comptc FROM fund_daily)
)
SELECT d.cnpj_fundo, d.prev_date, d.dt_comptc, CAST(m.idx - p.idx - 1 AS INTEGER) AS missing_days
FROM fund_days d JOIN market m ON m.dt_comptc = d.dt_comptc JOIN market p ON p.dt_comptc = d.prev_date
WHERE m.idx - p.idx - 1 > 0
