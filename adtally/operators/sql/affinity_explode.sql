-- One row per exposure and element of its affinity array, 1-based.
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
)
SELECT * FROM ae
