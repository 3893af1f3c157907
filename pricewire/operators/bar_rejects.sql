-- Current bars unusable as prices: missing/NaN close, else inconsistent range.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars)
  WHERE rn = 1
)
SELECT symbol, trade_date,
       CASE WHEN close IS NULL OR isnan(close) THEN 'close' ELSE 'range' END AS reason
FROM cur
WHERE close IS NULL OR isnan(close)
   OR high < low OR open < low OR open > high OR close < low OR close > high
