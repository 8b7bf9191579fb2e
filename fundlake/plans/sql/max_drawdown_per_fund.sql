-- Deepest drawdown per fund, its earliest trough date, the peak quota there and when
-- that peak was first reached.
WITH peaks AS (
    SELECT cnpj_fundo, dt_comptc, informe_id, vl_quota,
           MAX(vl_quota) OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc, informe_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM fund_daily
), dd AS (
    SELECT *, sign(rn) * sign(rd) * ((2 * abs(rn) * 100 + abs(rd)) // nullif(2 * abs(rd), 0)) AS d2
    FROM (SELECT *, 100 * (CAST(vl_quota * 1000000 AS HUGEINT) - CAST(peak * 1000000 AS HUGEINT)) AS rn,
                 CAST(peak * 1000000 AS HUGEINT) AS rd FROM peaks)
), trough AS (
    SELECT * FROM dd WHERE d2 IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo ORDER BY d2, dt_comptc, informe_id) = 1
)
SELECT t.cnpj_fundo, CAST(t.d2 AS DOUBLE) / 100 AS max_drawdown_pct, t.dt_comptc AS trough_date,
       t.peak AS peak_quota,
       (SELECT MIN(f.dt_comptc) FROM fund_daily f
        WHERE f.cnpj_fundo = t.cnpj_fundo AND f.dt_comptc <= t.dt_comptc AND f.vl_quota = t.peak) AS peak_date
FROM trough t
