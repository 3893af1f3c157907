-- Per returned url (trimmed): distinct responses and keywords, rows, first day.
WITH r AS (SELECT DISTINCT response_id, keyword, status, body FROM news_responses),
ok AS (
  SELECT response_id, lower(trim(keyword)) AS keyword, body FROM r
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), arr AS (SELECT * FROM ok WHERE json_type(body, '$.articles') = 'ARRAY'),
el AS (
  SELECT response_id, keyword, body, unnest(range(CAST(json_array_length(body, '$.articles') AS BIGINT))) AS i FROM arr
), a AS (
  SELECT response_id, keyword, json_extract(body, '$.articles[' || i || ']') AS a FROM el
), u AS (
  SELECT response_id, keyword,
    regexp_replace(json_extract_string(a, '$.url'), '^\s+|\s+$', '', 'g') AS url,
    CASE WHEN regexp_matches(split_part(json_extract_string(a, '$.publishedAt'), 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN TRY_CAST(split_part(json_extract_string(a, '$.publishedAt'), 'T', 1) AS DATE) END AS date
  FROM a
)
SELECT url, count(DISTINCT response_id) AS responses, count(DISTINCT keyword) AS keywords, count(*) AS rows, min(date) AS first_day
FROM u WHERE url IS NOT NULL AND url <> '' GROUP BY url
