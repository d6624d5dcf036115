-- Per served flight (row with the greatest flight name): ids, priority, active flag and one-line texts.
WITH pick AS (
  SELECT flight_id,
         max({'flight_name': flight_name, 'campaign_id': campaign_id, 'advertiser_id': advertiser_id,
              'priority_id': priority_id, 'is_active': is_active, 'custom_targeting': custom_targeting,
              'keywords': keywords}) AS r
  FROM served_flights GROUP BY flight_id
)
SELECT flight_id, r.campaign_id AS campaign_id, r.advertiser_id AS advertiser_id, r.priority_id AS priority_id,
       r.is_active AS active,
       regexp_replace(regexp_replace(coalesce(r.custom_targeting, ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                      '\r?\n', '\\n', 'g') AS targeting,
       regexp_replace(regexp_replace(coalesce(r.keywords, ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                      '\r?\n', '\\n', 'g') AS keywords
FROM pick
