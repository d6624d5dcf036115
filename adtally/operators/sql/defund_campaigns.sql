-- Positive ledger cash and promo of campaigns in regions 1..60 returned to the house.
WITH tot AS (SELECT a.account_id, a.owner_type, a.owner_id, a.fund,
             coalesce((SELECT sum(CASE WHEN l.side = 'credit' THEN l.amount WHEN l.side = 'debit' THEN -l.amount END)
                       FROM journal_lines l WHERE l.account_id = a.account_id), 0) AS bal FROM ledger_accounts a),
house AS (SELECT fund, min(account_id) AS id FROM ledger_accounts WHERE owner_type = 'house' GROUP BY fund),
funds AS (SELECT * FROM (VALUES ('cash'), ('promo')) v(fund)),
dc AS (
  SELECT c.campaign_id, f.flight_id, c.region_id, u.fund, t.account_id AS acc, t.bal
  FROM campaigns c CROSS JOIN funds u
  LEFT JOIN (SELECT campaign_id, min(flight_id) AS flight_id FROM flights GROUP BY campaign_id) f ON f.campaign_id = c.campaign_id
  LEFT JOIN (SELECT owner_id, fund, min(account_id) AS account_id FROM ledger_accounts WHERE owner_type = 'flight' GROUP BY ALL) a
    ON a.owner_id = f.flight_id AND a.fund = u.fund
  LEFT JOIN tot t ON t.account_id = a.account_id
  WHERE c.region_id BETWEEN 1 AND 60
), dcr AS (
  SELECT campaign_id, flight_id, region_id, fund, CAST(bal AS DECIMAL(38,10)) AS balance,
         CASE WHEN bal > 0 THEN acc END AS debit_account,
         CASE WHEN bal > 0 THEN (SELECT id FROM house h WHERE h.fund = dc.fund) END AS credit_account,
         CAST(CASE WHEN bal > 0 THEN bal END AS DECIMAL(38,10)) AS amount,
         CASE WHEN flight_id IS NULL THEN 'campaign has no flight'
              WHEN acc IS NULL THEN 'flight has no ' || fund || ' account' END AS error
  FROM dc
), og AS (
  -- regions are listed 60 down to 1, so the first listed region of an organization is its largest
  SELECT org_id, max(region_id) AS region_id FROM campaigns WHERE region_id BETWEEN 1 AND 60 GROUP BY org_id
), do_ AS (
  SELECT og.org_id, og.region_id, u.fund, t.account_id AS acc, t.bal
  FROM og CROSS JOIN funds u
  LEFT JOIN (SELECT owner_id, fund, min(account_id) AS account_id FROM ledger_accounts WHERE owner_type = 'organization' GROUP BY ALL) a
    ON a.owner_id = og.org_id AND a.fund = u.fund
  LEFT JOIN tot t ON t.account_id = a.account_id
), dor AS (
  SELECT org_id, region_id, fund, CAST(bal AS DECIMAL(38,10)) AS balance, CASE WHEN bal > 0 THEN acc END AS debit_account,
         CASE WHEN bal > 0 THEN (SELECT id FROM house h WHERE h.fund = do_.fund) END AS credit_account,
         CAST(CASE WHEN bal > 0 THEN bal END AS DECIMAL(38,10)) AS amount,
         CASE WHEN acc IS NULL THEN 'organization has no ' || fund || ' account' END AS error
  FROM do_
)
SELECT * FROM dcr
