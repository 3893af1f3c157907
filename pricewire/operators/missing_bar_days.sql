-- Listed symbols' exchange trading days without any delivery.
WITH delivered AS (SELECT DISTINCT symbol, trade_date FROM daily_bars),
ex_days AS (
  SELECT DISTINCT i.exchange, d.trade_date AS day FROM delivered d JOIN instruments i USING (symbol)
), bounds AS (SELECT exchange, min(day) AS first_day, max(day) AS last_day FROM ex_days GROUP BY exchange)
SELECT i.symbol, i.exchange, e.day
FROM instruments i
JOIN bounds b ON b.exchange = i.exchange
JOIN ex_days e ON e.exchange = i.exchange
WHERE e.day >= greatest(i.listed_on, b.first_day)
  AND e.day <= least(coalesce(i.delisted_on, b.last_day), b.last_day)
  AND NOT EXISTS (SELECT 1 FROM delivered x WHERE x.symbol = i.symbol AND x.trade_date = e.day)
