-- Correlation of each commodity's move with each stock's next one.
WITH p AS (
  SELECT symbol, trade_date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars
  ) WHERE rn = 1 AND NOT isnan(close) AND close > 0
), m AS (
  SELECT symbol, kind, trade_date, lag(trade_date) OVER w AS before, close / lag(close) OVER w - 1 AS move
  FROM p JOIN instruments USING (symbol) WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT s.symbol AS stock, c.symbol AS commodity, count(*) AS n,
  CASE WHEN count(*) > 1 AND max(s.move) - min(s.move) > 1e-12 AND max(c.move) - min(c.move) > 1e-12
       THEN corr(s.move, c.move) END AS corr
FROM m s JOIN m c ON s.before = c.trade_date AND c.before IS NOT NULL
WHERE s.kind = 'stock' AND c.kind = 'commodity'
GROUP BY ALL
