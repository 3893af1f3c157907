-- One row per article of each readable status-200 response; missing title/description give '', null stays null.
WITH r AS (SELECT DISTINCT response_id, keyword, status, body FROM news_responses),
ok AS (
  SELECT response_id, lower(trim(keyword)) AS keyword, body FROM r
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), arr AS (
  SELECT * FROM ok WHERE json_type(body, '$.articles') = 'ARRAY'
), el AS (
  SELECT response_id, keyword, body, unnest(range(CAST(json_array_length(body, '$.articles') AS BIGINT))) AS i FROM arr
), a AS (
  SELECT response_id, keyword, i, json_extract(body, '$.articles[' || i || ']') AS a FROM el
)
SELECT response_id, CAST(i AS INTEGER) AS position, keyword,
  CASE WHEN regexp_matches(split_part(json_extract_string(a, '$.publishedAt'), 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN TRY_CAST(split_part(json_extract_string(a, '$.publishedAt'), 'T', 1) AS DATE) END AS date,
  json_extract_string(a, '$.publishedAt') AS published_at,
  CASE WHEN json_exists(a, '$.title') THEN json_extract_string(a, '$.title') ELSE '' END AS title,
  CASE WHEN json_exists(a, '$.description') THEN json_extract_string(a, '$.description') ELSE '' END AS description
FROM a
