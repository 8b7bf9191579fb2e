-- Return from each fund's first to its last positive quota (ties on a date: smaller id).
WITH pos AS (SELECT * FROM fund_daily WHERE vl_quota > 0),
ends AS (
    SELECT cnpj_fundo,
           arg_min(dt_comptc, (dt_comptc, informe_id)) AS first_date,
           arg_min(vl_quota, (dt_comptc, informe_id)) AS first_quota,
           arg_max(dt_comptc, (dt_comptc, -informe_id)) AS last_date,
           arg_max(vl_quota, (dt_comptc, -informe_id)) AS last_quota,
           COUNT(DISTINCT dt_comptc) AS reports
    FROM pos GROUP BY cnpj_fundo
), ratio AS (
    SELECT *, 100 * (CAST(last_quota * 1000000 AS HUGEINT) - CAST(first_quota * 1000000 AS HUGEINT)) AS rn,
           CAST(first_quota * 1000000 AS HUGEINT) AS rd
    FROM ends
)
SELECT cnpj_fundo, first_date, first_quota, last_date, last_quota, CAST(reports AS BIGINT) AS reports,
       CAST(sign(rn) * sign(rd) * ((2 * abs(rn) * 10000 + abs(rd)) // nullif(2 * abs(rd), 0)) AS DOUBLE) / 10000
           AS cumulative_return_pct
FROM ratio
