-- Full audience report with share of known impressions and rank within bucket.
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
),
cr AS (
  SELECT ci.advertiser_id, ci.category_id, c.name AS category_name, c.parent_id,
         CASE WHEN c.parent_id = 0 THEN c.name ELSE p.name END AS parent_name, ci.impressions
  FROM (SELECT * FROM ci WHERE category_id IS NOT NULL) ci
  RIGHT JOIN category_tree c ON c.category_id = ci.category_id
  LEFT JOIN category_tree p ON p.category_id = c.parent_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY advertiser_id, parent_id
         ORDER BY impressions DESC NULLS LAST, category_id ASC NULLS LAST, category_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM cr
),
fnames AS (SELECT DISTINCT name FROM category_tree WHERE category_id IN (2, 3, 4, 5)),
bk AS (
  SELECT r.*, CAST(CASE WHEN r.parent_id IN (2, 3, 4, 5, 0) THEN r.parent_id ELSE -1 END AS INTEGER) AS bucket_id,
         CASE WHEN r.parent_name IN (SELECT name FROM fnames) THEN r.parent_name ELSE 'Other' END AS bucket_name
  FROM ranked r
), top AS (
  SELECT advertiser_id, category_id, category_name, parent_id, parent_name, bucket_id, bucket_name, impressions, rank
  FROM bk WHERE rank <= 5
),
k AS (SELECT * FROM bk WHERE advertiser_id IS NOT NULL),
tot AS (SELECT advertiser_id, sum(impressions) AS total FROM k GROUP BY advertiser_id)
SELECT k.advertiser_id, k.category_id, k.category_name, k.parent_id, k.parent_name, k.bucket_id, k.bucket_name,
       k.impressions, CAST(((200 * k.impressions + tot.total) // (2 * tot.total)) / 100.0 AS DECIMAL(10,2)) AS share,
       CAST(row_number() OVER (PARTITION BY k.advertiser_id, k.bucket_id
         ORDER BY k.impressions DESC NULLS LAST, k.category_id ASC NULLS LAST, k.category_name ASC NULLS LAST) AS INTEGER) AS rank
FROM k JOIN tot ON tot.advertiser_id = k.advertiser_id
