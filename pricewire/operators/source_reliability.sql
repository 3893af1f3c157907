-- Per source, how many crawled articles were later removed or restated.
WITH a AS (
  SELECT DISTINCT article_id, regexp_replace(source_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS source, title, description
  FROM news_articles
), u AS (
  SELECT a.article_id, u.title = '[Removed]' AS gone,
    u.title <> '[Removed]' AND (
      trim(regexp_replace(nfc_normalize(u.title), '[\s\x{00A0}]+', ' ', 'g')) <> trim(regexp_replace(nfc_normalize(coalesce(a.title, '')), '[\s\x{00A0}]+', ' ', 'g'))
      OR coalesce(trim(regexp_replace(nfc_normalize(u.description), '[\s\x{00A0}]+', ' ', 'g')) <> trim(regexp_replace(nfc_normalize(coalesce(a.description, '')), '[\s\x{00A0}]+', ' ', 'g')), false)
    ) AS reworded
  FROM article_updates u JOIN a USING (article_id)
), f AS (SELECT article_id, bool_or(gone) AS gone, bool_or(reworded) AS reworded FROM u GROUP BY article_id),
m AS (
  SELECT source, a.title = '[Removed]' OR coalesce(f.gone, false) AS removed, coalesce(f.reworded, false) AS restated
  FROM a LEFT JOIN f USING (article_id)
)
SELECT source, count(*) AS articles, count_if(removed)::BIGINT AS removed, count_if(restated)::BIGINT AS restated,
  count_if(removed OR restated) / count(*) AS share
FROM m GROUP BY source
