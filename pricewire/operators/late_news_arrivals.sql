-- Per trimmed source: dated articles, those fetched at/after day end + 2 days, largest delay.
WITH a AS (
  SELECT DISTINCT article_id,
    regexp_replace(source_name, '^\s+|\s+$', '', 'g') AS source,
    CASE WHEN regexp_matches(split_part(published_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(split_part(published_at, 'T', 1) AS DATE) END AS day,
    epoch(fetched_at) AS f
  FROM news_articles
), b AS (SELECT *, f - (epoch(day::TIMESTAMP) + 86400) AS lag_s FROM a WHERE day IS NOT NULL)
SELECT source, count(*) AS articles,
       count(*) FILTER (WHERE lag_s >= 2 * 86400) AS late,
       CAST(max(CASE WHEN lag_s >= 2 * 86400 THEN floor(lag_s / 86400) END) AS INTEGER) AS max_delay_days
FROM b GROUP BY source
