-- One row per (lang, normalized keyword) with its variants.
WITH n AS (
  SELECT lang, lower(regexp_replace(regexp_replace(nfc_normalize(keyword), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '[\s\x{00A0}]+', ' ', 'g')) AS keyword,
         keyword_id, topic, added_on
  FROM watch_keywords
)
SELECT lang, keyword, min(keyword_id) AS keyword_id, arg_min(topic, keyword_id) AS topic,
       count(*) AS variants, min(added_on) AS first_added
FROM n WHERE keyword <> '' GROUP BY lang, keyword
