-- Forward fill of the close, then leading NULLs from the first known close.
WITH panel AS (
  SELECT symbol, trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars)
  WHERE rn = 1
), f AS (
  SELECT symbol, trade_date, close,
    last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_ffill,
    first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_close
  FROM panel
)
SELECT symbol, trade_date, close, close_ffill, coalesce(close_ffill, first_close) AS close_filled FROM f
