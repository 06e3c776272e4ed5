SELECT url,
  min(attempt) FILTER (WHERE status = 200 AND attempt <= 3) AS ok_attempt,
  arg_min(body, attempt) FILTER (WHERE status = 200 AND attempt <= 3) AS body,
  count(DISTINCT attempt)::INTEGER AS attempts_seen
FROM crawl_responses GROUP BY url
