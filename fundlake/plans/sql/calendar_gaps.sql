-- Report dates of stored facts outside the 2024 calendar, with their fact counts.
SELECT dt_comptc, CAST(COUNT(*) AS BIGINT) AS facts
FROM fund_daily
WHERE dt_comptc NOT BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY dt_comptc
