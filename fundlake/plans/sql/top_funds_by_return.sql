-- The ten best funds by monthly quota return within each class and month.
WITH daily AS (
    SELECT * FROM fund_daily
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, dt_comptc ORDER BY informe_id) = 1
), months AS (
    SELECT cnpj_fundo, CAST(year(dt_comptc) * 100 + month(dt_comptc) AS INTEGER) AS month, vl_quota AS last_quota
    FROM daily
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo, year(dt_comptc), month(dt_comptc) ORDER BY dt_comptc DESC) = 1
), ratio AS (
    SELECT *, LAG(last_quota) OVER (PARTITION BY cnpj_fundo ORDER BY month) AS base FROM months
), returns AS (
    SELECT cnpj_fundo, month,
           CAST(sign(rn) * sign(rd) * ((2 * abs(rn) * 10000 + abs(rd)) // nullif(2 * abs(rd), 0)) AS DOUBLE) / 10000
               AS month_return_pct
    FROM (SELECT *, 100 * (CAST(last_quota * 1000000 AS HUGEINT) - CAST(base * 1000000 AS HUGEINT)) AS rn,
                 CAST(base * 1000000 AS HUGEINT) AS rd FROM ratio)
), attrs AS (
    SELECT * FROM fund_versions WHERE is_current
    QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj_fundo ORDER BY fund_sk DESC) = 1
)
SELECT month, classe, rank, cnpj_fundo, denom_social, month_return_pct FROM (
    SELECT r.month, a.classe, r.cnpj_fundo, a.denom_social, r.month_return_pct,
           CAST(ROW_NUMBER() OVER (PARTITION BY r.month, a.classe
                                   ORDER BY r.month_return_pct DESC, r.cnpj_fundo) AS INTEGER) AS rank
    FROM returns r LEFT JOIN attrs a ON a.cnpj_fundo = r.cnpj_fundo
    WHERE r.month_return_pct IS NOT NULL AND a.classe IS NOT NULL
) WHERE rank <= 10
