-- Quota moves of at least 20% whose next quota is back within 1% of the previous one.
WITH w AS (
    SELECT cnpj_fundo, dt_comptc, vl_quota,
           LAG(vl_quota) OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc, informe_id) AS previous_quota,
           LEAD(vl_quota) OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc, informe_id) AS next_quota
    FROM fund_daily
), r AS (
    SELECT *,
           100 * (CAST(vl_quota * 1000000 AS HUGEINT) - CAST(previous_quota * 1000000 AS HUGEINT)) AS rn,
           CAST(previous_quota * 1000000 AS HUGEINT) AS rd
    FROM w
), s AS (
    SELECT *, sign(rn) * sign(rd) * ((2 * abs(rn) * 10000 + abs(rd)) // nullif(2 * abs(rd), 0)) AS ret4
    FROM r
)
SELECT cnpj_fundo, dt_comptc, previous_quota, vl_quota, next_quota, CAST(ret4 AS DOUBLE) / 10000 AS retorno_diario_pct
FROM s
WHERE abs(ret4) >= 200000
  AND abs(next_quota - previous_quota) * 100 <= abs(previous_quota)
