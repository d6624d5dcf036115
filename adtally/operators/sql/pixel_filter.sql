-- Click hits with status 302 and a real, non-monitor user agent (all days).
WITH hits AS (
  SELECT hit_time, date_key, http.url AS url, http.status_code AS status_code, http.useragent AS useragent,
         http.forwarded_for AS forwarded_for
  FROM pixel_hits
  WHERE contains(http.url, 'etype=ctr') AND http.status_code = 302 AND http.useragent IS NOT NULL
    AND http.useragent NOT IN ('Acme Uptime Synthetic Probe', 'Acme Browser Regression Suite')
)
SELECT hit_time, date_key, url, status_code, useragent, forwarded_for FROM hits
