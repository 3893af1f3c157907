-- The last ceil(0.2 n) panel rows of each symbol are test rows.
WITH panel AS (
  SELECT symbol, trade_date
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars)
  WHERE rn = 1
)
SELECT symbol, trade_date,
  row_number() OVER (PARTITION BY symbol ORDER BY trade_date) > count(*) OVER (PARTITION BY symbol) - ceil(0.2 * count(*) OVER (PARTITION BY symbol)) AS is_test
FROM panel
