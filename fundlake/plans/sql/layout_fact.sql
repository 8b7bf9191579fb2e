-- Every stored fact with its month as the integer yyyyMM.
SELECT *, CAST(year(dt_comptc) * 100 + month(dt_comptc) AS INTEGER) AS month FROM fund_daily
