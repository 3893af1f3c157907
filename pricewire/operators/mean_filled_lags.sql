-- Previous row's gap-filled close; first row takes the series mean of the filled close.
WITH panel AS (
  SELECT symbol, trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars)
  WHERE rn = 1
), f AS (
  SELECT symbol, trade_date,
    coalesce(
      last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ) AS close_filled
  FROM panel
)
SELECT symbol, trade_date,
  coalesce(lag(close_filled, 1) OVER (PARTITION BY symbol ORDER BY trade_date), avg(close_filled) OVER (PARTITION BY symbol)) AS close_lag1
FROM f
