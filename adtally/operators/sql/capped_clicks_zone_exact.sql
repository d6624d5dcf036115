-- Billable clicks with at most 5 per burst key, other clicks unchanged.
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
cut AS (
  SELECT date_key, ip_address,
         split_part(replace(replace(url, '/pixel?etype=ctr&payload=', ''), '%3D', ''), '&', 1) AS s
  FROM dedup
), dec AS (
  SELECT date_key, ip_address,
         CASE WHEN regexp_full_match(s, '[A-Za-z0-9_-]*={0,2}') THEN
           TRY(from_base64(rpad(translate(rtrim(s, '='), '-_', '+/'),
                                CAST(ceil(length(rtrim(s, '=')) / 4) * 4 AS INTEGER), '='))) END AS b
  FROM cut
), txt AS (
  -- bytes that are not UTF-8 cannot be held as text here; such payloads are not JSON either
  SELECT date_key, ip_address, CASE WHEN b IS NOT NULL THEN coalesce(TRY(decode(b)), '<not utf-8>') END AS payload
  FROM dec
), js AS (
  SELECT date_key, ip_address,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
  FROM txt WHERE payload IS NOT NULL AND payload <> ''
), f AS (
  SELECT date_key, ip_address,
         json_extract_string(j, '$.uuid') AS uuid, json_extract_string(j, '$.flight_id') AS flight_id,
         json_extract_string(j, '$.campaign_id') AS campaign_id, json_extract_string(j, '$.creative_id') AS creative_id,
         json_extract_string(j, '$.zones') AS zones, json_extract_string(j, '$.click_spend') AS click_spend,
         json_extract_string(j, '$.impression_spend') AS impression_spend,
         json_extract_string(j, '$.sales_region') AS sales_region,
         json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.anonymous_id') AS anonymous_id
  FROM js
), sc AS (
  SELECT uuid AS session_id, flight_id, campaign_id, creative_id,
         CASE WHEN TRY_CAST(zones AS DECIMAL(38,10)) = floor(TRY_CAST(zones AS DECIMAL(38,10)))
              THEN TRY_CAST(TRY_CAST(zones AS DECIMAL(38,10)) AS INTEGER) END AS zone_id,
         CASE WHEN click_spend IS NULL OR click_spend = '' THEN 0.0 ELSE TRY_CAST(click_spend AS DOUBLE) END AS click_spend,
         CASE WHEN impression_spend IS NULL OR impression_spend = '' THEN 0.0
              ELSE TRY_CAST(impression_spend AS DOUBLE) END AS impression_spend,
         CASE WHEN sales_region IS NULL OR sales_region = '' THEN 0
              WHEN TRY_CAST(sales_region AS DECIMAL(38,10)) = floor(TRY_CAST(sales_region AS DECIMAL(38,10)))
              THEN TRY_CAST(TRY_CAST(sales_region AS DECIMAL(38,10)) AS INTEGER) END AS region_id,
         user_id, anonymous_id, ip_address, date_key
  FROM f
),
bk AS (
  SELECT date_key, session_id, flight_id, creative_id, zone_id FROM sc
  GROUP BY date_key, session_id, flight_id, creative_id, zone_id HAVING count(*) > 5
), inb AS (
  SELECT sc.*, row_number() OVER (PARTITION BY sc.date_key, sc.session_id, sc.flight_id, sc.creative_id, sc.zone_id
    ORDER BY flight_id, campaign_id, creative_id, zone_id, click_spend, impression_spend, region_id, date_key) AS rn
  FROM sc WHERE EXISTS (SELECT 1 FROM bk WHERE bk.date_key = sc.date_key
    AND bk.session_id IS NOT DISTINCT FROM sc.session_id AND bk.flight_id IS NOT DISTINCT FROM sc.flight_id
    AND bk.creative_id IS NOT DISTINCT FROM sc.creative_id AND bk.zone_id IS NOT DISTINCT FROM sc.zone_id)
), outb AS (
  SELECT * FROM sc WHERE NOT EXISTS (SELECT 1 FROM bk WHERE bk.date_key = sc.date_key
    AND bk.session_id IS NOT DISTINCT FROM sc.session_id AND bk.flight_id IS NOT DISTINCT FROM sc.flight_id
    AND bk.creative_id IS NOT DISTINCT FROM sc.creative_id AND bk.zone_id IS NOT DISTINCT FROM sc.zone_id)
)
SELECT flight_id, campaign_id, creative_id, zone_id, click_spend, impression_spend, region_id, date_key
FROM inb WHERE rn <= 5
UNION ALL
SELECT flight_id, campaign_id, creative_id, zone_id, click_spend, impression_spend, region_id, date_key FROM outb
