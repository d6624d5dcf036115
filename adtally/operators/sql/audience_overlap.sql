-- Users that each two advertisers share, and their share of both audiences together.
WITH reached AS (
  SELECT DISTINCT advertiser_id, user_id FROM audience_exposures WHERE user_id IS NOT NULL
), sizes AS (
  SELECT advertiser_id, count(*) AS users FROM reached GROUP BY advertiser_id
), pairs AS (
  SELECT a.advertiser_id, b.advertiser_id AS other_id, count(*) AS shared
  FROM reached a JOIN reached b ON a.user_id = b.user_id AND a.advertiser_id < b.advertiser_id
  GROUP BY a.advertiser_id, b.advertiser_id
)
SELECT p.advertiser_id, p.other_id, p.shared, s.users, o.users AS other_users,
       p.shared / CAST(s.users + o.users - p.shared AS DOUBLE) AS overlap
FROM pairs p JOIN sizes s ON s.advertiser_id = p.advertiser_id JOIN sizes o ON o.advertiser_id = p.other_id
