WITH a AS (SELECT DISTINCT url, attempt, status, fetched_at FROM crawl_responses),
u AS (
  SELECT url,
    regexp_replace(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1)), '^www\.', '') AS host,
    count(*) AS attempts,
    bool_or(status = 200 AND attempt BETWEEN 1 AND 3) AS ok,
    bool_or(status = 200) AS any_ok,
    count(*) FILTER (WHERE status = 429) AS throttled,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
    count(*) FILTER (WHERE status IS NULL) AS timeouts,
    max(fetched_at) AS last_fetch
  FROM a GROUP BY url
)
SELECT host, count(*)::BIGINT AS urls, sum(attempts)::BIGINT AS attempts,
  count(*) FILTER (WHERE ok)::BIGINT AS ok_urls, sum(throttled)::BIGINT AS throttled,
  sum(server_errors)::BIGINT AS server_errors, sum(timeouts)::BIGINT AS timeouts,
  count(*) FILTER (WHERE NOT coalesce(any_ok, false))::BIGINT AS given_up,
  (count(*) FILTER (WHERE ok))::DOUBLE / count(*)::DOUBLE AS success_rate,
  max(last_fetch) AS last_fetch
FROM u GROUP BY host
