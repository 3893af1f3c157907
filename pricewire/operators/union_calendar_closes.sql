-- Every panel symbol on every day any symbol traded, with its close or NULL.
WITH panel AS (
  SELECT symbol, trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars)
  WHERE rn = 1
), days AS (SELECT DISTINCT trade_date AS date FROM panel), syms AS (SELECT DISTINCT symbol FROM panel)
SELECT d.date, s.symbol, p.close
FROM days d CROSS JOIN syms s LEFT JOIN panel p ON p.symbol = s.symbol AND p.trade_date = d.date
