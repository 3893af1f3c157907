-- Per symbol: distinct deliveries, late ones (grace 1 day), restated days, largest delay.
WITH d AS (SELECT DISTINCT symbol, trade_date, open, high, low, close, volume, received_at FROM daily_bars),
per_day AS (
  SELECT symbol, trade_date,
         count(*) AS deliveries,
         sum(CASE WHEN epoch(received_at) >= (epoch(trade_date::TIMESTAMP) + 2 * 86400) THEN 1 ELSE 0 END) AS late,
         count(DISTINCT (open, high, low, close, volume)) > 1 AS restated,
         max(CAST(floor(epoch(received_at) / 86400) AS BIGINT) - CAST(epoch(trade_date::TIMESTAMP) / 86400 AS BIGINT)) AS max_delay
  FROM d GROUP BY symbol, trade_date
)
SELECT symbol, CAST(sum(deliveries) AS BIGINT) AS deliveries, CAST(sum(late) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE restated) AS BIGINT) AS restated, CAST(max(max_delay) AS INTEGER) AS max_delay_days
FROM per_day GROUP BY symbol
