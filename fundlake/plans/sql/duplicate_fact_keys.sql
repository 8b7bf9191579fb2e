-- Fund-days stored more than once, with their ids and whether all seven measures agree.
SELECT cnpj_fundo, dt_comptc, CAST(COUNT(*) AS INTEGER) AS copies,
       list_sort(list(informe_id)) AS informe_ids,
       COUNT(DISTINCT (vl_total, vl_quota, vl_patrim_liq, captc_dia, resg_dia, nr_cotst, capt_liquida_dia)) = 1
           AS same_values
FROM fund_daily
GROUP BY cnpj_fundo, dt_comptc
HAVING COUNT(*) >= 2
