-- Errors of predicting each test row's filled close by the mean-filled lag.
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
), l AS (
  SELECT *,
    coalesce(lag(close_filled, 1) OVER (PARTITION BY symbol ORDER BY trade_date), avg(close_filled) OVER (PARTITION BY symbol)) AS close_lag1,
    row_number() OVER (PARTITION BY symbol ORDER BY trade_date) > count(*) OVER (PARTITION BY symbol) - ceil(0.2 * count(*) OVER (PARTITION BY symbol)) AS is_test
  FROM f
)
SELECT symbol, count(*) AS n_test, avg(abs(close_filled - close_lag1)) AS mae,
       sqrt(avg((close_filled - close_lag1) * (close_filled - close_lag1))) AS rmse
FROM l WHERE is_test AND close_filled IS NOT NULL GROUP BY symbol
