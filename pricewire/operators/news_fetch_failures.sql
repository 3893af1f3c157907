-- Per keyword: calls, failed calls, unreadable 200 bodies, articles received.
WITH r AS (
  SELECT DISTINCT response_id, lower(trim(keyword)) AS keyword, status, body FROM news_responses
), c AS (
  SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok FROM r
)
SELECT keyword, count(*) AS calls,
  count(*) FILTER (WHERE status <> 200) AS failed,
  count(*) FILTER (WHERE status = 200 AND NOT coalesce(ok, false)) AS unreadable,
  CAST(coalesce(sum(CASE WHEN ok THEN CASE WHEN json_type(body, '$.articles') = 'ARRAY' THEN json_array_length(body, '$.articles') ELSE 0 END ELSE 0 END), 0) AS BIGINT) AS articles
FROM c GROUP BY keyword
