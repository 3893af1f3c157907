-- Publication day: text before the first 'T', read strictly as yyyy-MM-dd.
SELECT DISTINCT article_id,
  CASE WHEN regexp_matches(split_part(published_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN TRY_CAST(split_part(published_at, 'T', 1) AS DATE) END AS day
FROM news_articles
