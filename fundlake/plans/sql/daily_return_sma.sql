-- Daily quota return and 7-row moving average of net flow per fund, for funds with
-- a current version. Exact: quotas scaled to integers, rounding half away from zero.
WITH lagged AS (
    SELECT informe_id, cnpj_fundo, dt_comptc, vl_quota, capt_liquida_dia,
           LAG(vl_quota) OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc, informe_id) AS previous
    FROM fund_daily
), joined AS (
    SELECT v.denom_social, v.fund_sk, l.*
    FROM lagged l JOIN fund_versions v ON v.cnpj_fundo = l.cnpj_fundo AND v.is_current
    WHERE l.previous IS NOT NULL
), framed AS (
    SELECT *,
           SUM(CAST(capt_liquida_dia * 100 AS HUGEINT)) OVER w AS s,
           COUNT(capt_liquida_dia) OVER w AS n,
           100 * (CAST(vl_quota * 1000000 AS HUGEINT) - CAST(previous * 1000000 AS HUGEINT)) AS rn,
           CAST(previous * 1000000 AS HUGEINT) AS rd
    FROM joined
    WINDOW w AS (PARTITION BY cnpj_fundo ORDER BY dt_comptc, informe_id, fund_sk
                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT denom_social, cnpj_fundo, dt_comptc, vl_quota,
       CAST(sign(rn) * sign(rd) * ((2 * abs(rn) * 10000 + abs(rd)) // nullif(2 * abs(rd), 0)) AS DOUBLE) / 10000
           AS retorno_diario_pct,
       CAST(sign(s) * ((2 * abs(s) + n) // nullif(2 * n, 0)) AS DOUBLE) / 100 AS media_movel_captacao_7d
FROM framed
