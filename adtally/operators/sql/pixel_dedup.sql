-- Proxy retries collapsed per (hit time, URL, day), keeping the greatest address.
WITH hits AS (
  SELECT hit_time, date_key, http.url AS url, http.status_code AS status_code, http.useragent AS useragent,
         http.forwarded_for AS forwarded_for
  FROM pixel_hits
  WHERE contains(http.url, 'etype=ctr') AND http.status_code = 302 AND http.useragent IS NOT NULL
    AND http.useragent NOT IN ('Acme Uptime Synthetic Probe', 'Acme Browser Regression Suite')
),
dedup AS (
  SELECT hit_time, url, max(forwarded_for) AS ip_address, date_key FROM hits GROUP BY hit_time, url, date_key
)
SELECT hit_time, url, ip_address, date_key FROM dedup
