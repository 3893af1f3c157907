-- Means of the non-null closes over up to the last 7 / 14 panel rows.
WITH panel AS (
  SELECT symbol, trade_date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars)
  WHERE rn = 1
)
SELECT symbol, trade_date,
  avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
  avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS mean_14
FROM panel
