-- Means over the last 7 / 14 panel rows, NULL unless every close in the frame exists.
WITH panel AS (
  SELECT symbol, trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars)
  WHERE rn = 1
)
SELECT symbol, trade_date, close,
  CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
       THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS mean_7,
  CASE WHEN count(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) = 14
       THEN avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS mean_14
FROM panel
