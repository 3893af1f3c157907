-- Unwatched words, and how their share of a day's articles goes with the market's move.
WITH a AS (
  SELECT DISTINCT article_id, title, description,
    CASE WHEN regexp_matches(split_part(published_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(split_part(published_at, 'T', 1) AS DATE) END AS day
  FROM news_articles WHERE lang = 'en'
), p AS (
  SELECT symbol, trade_date, close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY received_at DESC) AS rn FROM daily_bars
  ) WHERE rn = 1 AND NOT isnan(close) AND close > 0
), span AS (
  SELECT trade_date AS lo, lead(trade_date) OVER w AS hi, abs(lead(close) OVER w / close - 1) AS move
  FROM p WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), n AS (SELECT day, count(*) AS n FROM a WHERE day IS NOT NULL GROUP BY day),
d AS (SELECT day, n, avg(move) AS move FROM n JOIN span ON day >= lo AND day < hi GROUP BY ALL),
t AS (
  SELECT day, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(coalesce(title, '') || ' | ' || coalesce(description, ''))), '[\p{L}\p{N}]+'))) AS word
  FROM a JOIN d USING (day)
), c AS (SELECT day, word, count(*) AS c FROM t GROUP BY ALL),
grid AS (
  SELECT w.word, coalesce(c.c, 0) AS c, coalesce(c.c, 0) / d.n AS share, d.move
  FROM (SELECT DISTINCT word FROM c) w CROSS JOIN d LEFT JOIN c ON c.word = w.word AND c.day = d.day
)
SELECT word, sum(c)::BIGINT AS articles,
  CASE WHEN max(share) > min(share) AND max(move) > min(move) THEN corr(share, move) END AS corr
FROM grid
WHERE word NOT IN (
  SELECT k[1] FROM (SELECT regexp_extract_all(lower(nfc_normalize(keyword)), '[\p{L}\p{N}]+') AS k FROM watch_keywords) WHERE len(k) = 1
)
GROUP BY word
