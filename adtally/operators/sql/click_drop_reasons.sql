-- Hits dropped per day and reason by the click filter, dedup and decode steps.
WITH hits AS (
  SELECT hit_time, date_key, http.url AS url, http.status_code AS status_code, http.useragent AS useragent,
         http.forwarded_for AS forwarded_for
  FROM pixel_hits
  WHERE contains(http.url, 'etype=ctr') AND http.status_code = 302 AND http.useragent IS NOT NULL
    AND http.useragent NOT IN ('Acme Uptime Synthetic Probe', 'Acme Browser Regression Suite')
),
dedup AS (
  SELECT hit_time, url, max(forwarded_for) AS ip_address, date_key FROM hits GROUP BY hit_time, url, date_key
),
steps AS (
  SELECT date_key,
    count(*) FILTER (WHERE NOT coalesce(contains(http.url, 'etype=ctr'), false)) AS not_click,
    count(*) FILTER (WHERE coalesce(contains(http.url, 'etype=ctr'), false) AND NOT coalesce(http.status_code = 302, false)) AS bad_status,
    count(*) FILTER (WHERE coalesce(contains(http.url, 'etype=ctr'), false) AND coalesce(http.status_code = 302, false)
                     AND http.useragent IS NULL) AS no_agent,
    count(*) FILTER (WHERE coalesce(contains(http.url, 'etype=ctr'), false) AND coalesce(http.status_code = 302, false)
                     AND http.useragent IN ('Acme Uptime Synthetic Probe', 'Acme Browser Regression Suite')) AS bot_agent
  FROM pixel_hits GROUP BY date_key
), cut AS (
  SELECT date_key, split_part(replace(replace(url, '/pixel?etype=ctr&payload=', ''), '%3D', ''), '&', 1) AS s FROM dedup
), dec AS (
  SELECT date_key, CASE WHEN regexp_full_match(s, '[A-Za-z0-9_-]*={0,2}') THEN
           TRY(from_base64(rpad(translate(rtrim(s, '='), '-_', '+/'),
                                CAST(ceil(length(rtrim(s, '=')) / 4) * 4 AS INTEGER), '='))) END AS b
  FROM cut
), losses AS (
  SELECT h.date_key, h.n - d.n AS proxy_retry, d.bad AS undecodable
  FROM (SELECT date_key, count(*) AS n FROM hits GROUP BY date_key) h
  JOIN (SELECT date_key, count(*) AS n, count(*) FILTER (WHERE b IS NULL OR octet_length(b) = 0) AS bad
        FROM dec GROUP BY date_key) d ON d.date_key = h.date_key
)
SELECT date_key, 'not_click' AS reason, not_click AS hits FROM steps
UNION ALL SELECT date_key, 'bad_status', bad_status FROM steps
UNION ALL SELECT date_key, 'no_agent', no_agent FROM steps
UNION ALL SELECT date_key, 'bot_agent', bot_agent FROM steps
UNION ALL SELECT date_key, 'proxy_retry', proxy_retry FROM losses
UNION ALL SELECT date_key, 'undecodable', undecodable FROM losses
