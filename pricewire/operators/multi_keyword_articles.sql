-- Per day: matched articles, those under two or more keywords, and (article, keyword) rows.
WITH d AS (
  SELECT DISTINCT article_id, lang, title, description,
    CASE WHEN regexp_matches(split_part(published_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(split_part(published_at, 'T', 1) AS DATE) END AS day
  FROM news_articles
), hi AS (SELECT max(day) AS hi FROM d),
win AS (SELECT article_id, day, title, description FROM d, hi WHERE lang = 'en' AND day BETWEEN hi.hi - 30 AND hi.hi),
kw AS (
  SELECT DISTINCT lower(regexp_replace(regexp_replace(nfc_normalize(keyword), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')) AS keyword
  FROM watch_keywords WHERE lang = 'en'
), pat AS (
  SELECT keyword, ' ' || array_to_string(regexp_extract_all(lower(nfc_normalize(keyword)), '[\p{L}\p{N}]+'), '  ') || ' ' AS p
  FROM kw WHERE len(regexp_extract_all(lower(nfc_normalize(keyword)), '[\p{L}\p{N}]+')) > 0
), txt AS (
  SELECT article_id, day,
    ' ' || array_to_string(regexp_extract_all(lower(nfc_normalize(coalesce(title, ''))), '[\p{L}\p{N}]+'), '  ') || ' ' AS t,
    ' ' || array_to_string(regexp_extract_all(lower(nfc_normalize(coalesce(description, ''))), '[\p{L}\p{N}]+'), '  ') || ' ' AS s
  FROM win
), matches AS (
  SELECT article_id, keyword, day,
    CAST((length(t) - length(replace(t, p, ''))) // length(p) + (length(s) - length(replace(s, p, ''))) // length(p) AS BIGINT) AS hits
  FROM txt CROSS JOIN pat
)
SELECT day, count(*) AS articles, count(*) FILTER (WHERE nk >= 2) AS shared, CAST(sum(nk) AS BIGINT) AS keyword_rows
FROM (SELECT day, article_id, count(DISTINCT keyword) AS nk FROM matches WHERE hits >= 1 GROUP BY day, article_id)
GROUP BY day
