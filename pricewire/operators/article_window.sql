-- Distinct English articles published in the last 30 days up to the corpus's latest publication day.
WITH d AS (
  SELECT DISTINCT article_id, lang, title, description,
    CASE WHEN regexp_matches(split_part(published_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(split_part(published_at, 'T', 1) AS DATE) END AS day
  FROM news_articles
), hi AS (SELECT max(day) AS hi FROM d)
SELECT article_id, day, title, description
FROM d, hi
WHERE lang = 'en' AND day BETWEEN hi.hi - 30 AND hi.hi
