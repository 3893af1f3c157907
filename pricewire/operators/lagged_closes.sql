-- The previous panel row's close per symbol.
WITH panel AS (
  SELECT symbol, trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars)
  WHERE rn = 1
)
SELECT symbol, trade_date, lag(close, 1) OVER (PARTITION BY symbol ORDER BY trade_date) AS close_lag FROM panel
