-- Share with names for focus categories and their direct children.
WITH ex AS (
  SELECT e.date_key, e.advertiser_id, e.flight_id, e.user_id, CAST(u.pos AS INTEGER) AS position,
         json_extract_string(u.el, '$.value') AS v, json_extract_string(u.el, '$.percent') AS pct
  FROM audience_exposures e,
       LATERAL (SELECT generate_subscripts(CAST(e.categories AS JSON[]), 1) AS pos,
                       unnest(CAST(e.categories AS JSON[])) AS el) u
  WHERE json_valid(e.categories) AND json_type(e.categories) = 'ARRAY' AND json_array_length(e.categories) > 0
), ae AS (
  SELECT date_key, advertiser_id, flight_id, user_id, position,
         CASE WHEN TRY_CAST(v AS DECIMAL(38,10)) = floor(TRY_CAST(v AS DECIMAL(38,10)))
              THEN TRY_CAST(TRY_CAST(v AS DECIMAL(38,10)) AS INTEGER) END AS category_id,
         TRY_CAST(pct AS DOUBLE) AS percent
  FROM ex
),
ci AS (
  SELECT advertiser_id, category_id, count(*) AS impressions FROM ae GROUP BY advertiser_id, category_id
)
SELECT ci.advertiser_id, ci.category_id, c.name AS category_name, c.parent_id, ci.impressions,
       CAST(((200 * ci.impressions + t.total) // (2 * t.total)) / 100.0 AS DECIMAL(10,2)) AS share
FROM ci JOIN category_tree c ON c.category_id = ci.category_id
JOIN (SELECT advertiser_id, sum(impressions) AS total FROM ci GROUP BY advertiser_id) t ON t.advertiser_id = ci.advertiser_id
WHERE ci.category_id IN (2, 3, 4, 5) OR c.parent_id IN (2, 3, 4, 5)
