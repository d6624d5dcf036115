-- Available cash and promo per campaign in regions 1..60, whole dollars and cents.
WITH bal AS (
  SELECT a.owner_id AS flight_id,
    (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(CASE WHEN l.side = 'credit' THEN l.amount
            WHEN l.side = 'debit' THEN -l.amount END), 0) END
     FROM ledger_accounts a2 LEFT JOIN journal_lines l ON l.account_id = a2.account_id
     WHERE a2.owner_type = 'flight' AND a2.owner_id = a.owner_id AND a2.fund = 'cash') AS cash,
    (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(CASE WHEN l.side = 'credit' THEN l.amount
            WHEN l.side = 'debit' THEN -l.amount END), 0) END
     FROM ledger_accounts a2 LEFT JOIN journal_lines l ON l.account_id = a2.account_id
     WHERE a2.owner_type = 'flight' AND a2.owner_id = a.owner_id AND a2.fund = 'promo') AS promo
  FROM (SELECT DISTINCT owner_id FROM ledger_accounts WHERE owner_type = 'flight' AND fund IN ('cash', 'promo')) a
), av AS (
  SELECT b.flight_id,
         CAST(trunc(b.cash - coalesce(f.unsettled_cash, 0)) AS BIGINT) AS ac,
         CAST(trunc(b.promo - coalesce(f.unsettled_promo, 0)) AS BIGINT) AS ap
  FROM bal b LEFT JOIN flights f ON f.flight_id = b.flight_id
)
SELECT c.region_id, c.org_id, c.campaign_id,
       CAST(floor(av.ac / 100.0) AS BIGINT) AS cash_dollars, CAST(floor(av.ap / 100.0) AS BIGINT) AS promo_dollars,
       av.ac AS cash_cents, av.ap AS promo_cents
FROM campaigns c LEFT JOIN flights f ON f.campaign_id = c.campaign_id LEFT JOIN av ON av.flight_id = f.flight_id
WHERE c.region_id BETWEEN 1 AND 60
