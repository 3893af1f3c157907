-- Current bar per (symbol, trade_date): the latest delivery; NaN close as NULL,
-- and the delivery time as a UTC timestamp without zone, as Spark returns it.
SELECT symbol, trade_date, open, high, low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, timezone('UTC', received_at) AS received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn
  FROM daily_bars
) WHERE rn = 1
