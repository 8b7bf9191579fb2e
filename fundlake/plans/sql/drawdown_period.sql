-- Drawdown rows dated in the first quarter of 2024, the peak taken over all earlier rows.
WITH peaks AS (
    SELECT cnpj_fundo, dt_comptc, informe_id, vl_quota,
           MAX(vl_quota) OVER (PARTITION BY cnpj_fundo ORDER BY dt_comptc, informe_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cota_maxima_historica
    FROM fund_daily
), ratio AS (
    SELECT *,
           100 * (CAST(vl_quota * 1000000 AS HUGEINT) - CAST(cota_maxima_historica * 1000000 AS HUGEINT)) AS rn,
           CAST(cota_maxima_historica * 1000000 AS HUGEINT) AS rd
    FROM peaks
)
SELECT cnpj_fundo, dt_comptc, vl_quota, cota_maxima_historica,
       CAST(sign(rn) * sign(rd) * ((2 * abs(rn) * 100 + abs(rd)) // nullif(2 * abs(rd), 0)) AS DOUBLE) / 100
           AS drawdown_pct
FROM ratio
WHERE dt_comptc BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
ORDER BY drawdown_pct ASC NULLS LAST
