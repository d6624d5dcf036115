-- House correction to organization, then whole cents on to the flight, per shortfall.
WITH lines AS (SELECT account_id, side, amount, description FROM journal_lines),
acc AS (
  SELECT a.owner_id AS flight_id, a.fund,
         coalesce((SELECT sum(CASE WHEN l.side = 'credit' THEN l.amount WHEN l.side = 'debit' THEN -l.amount END)
                   FROM lines l WHERE l.account_id = a.account_id), 0) AS bal
  FROM ledger_accounts a WHERE a.owner_type = 'flight' AND a.fund IN ('cash', 'promo')
), fb AS (
  SELECT acc.flight_id,
    sum(CAST(trunc(acc.bal - CASE WHEN acc.fund = 'cash' THEN coalesce(f.unsettled_cash, 0)
                                  ELSE coalesce(f.unsettled_promo, 0) END) AS BIGINT)) AS flight_balance
  FROM acc JOIN flights f ON f.flight_id = acc.flight_id GROUP BY acc.flight_id
), rev AS (
  SELECT f.flight_id, 100 * coalesce((SELECT sum(d.revenue) FROM revenue_deltas d WHERE d.flight_id = f.flight_id), 0) AS r
  FROM flights f
), snap AS (
  SELECT f.flight_id, f.campaign_id, c.org_id, f.external_id, f.lifetime_cap, rev.r AS revenue_cents,
         CAST(coalesce(fb.flight_balance, 0) AS BIGINT) AS flight_balance, f.lifetime_cap - rev.r AS server_balance
  FROM flights f LEFT JOIN campaigns c ON c.campaign_id = f.campaign_id
  JOIN rev ON rev.flight_id = f.flight_id LEFT JOIN fb ON fb.flight_id = f.flight_id
), sb AS (
  SELECT f.flight_id, coalesce((SELECT sum(CASE
        WHEN l.side = 'credit' AND l.description <> 'advertising.lifetime_cap_adjustment.credit_exclusion' THEN l.amount
        WHEN l.side = 'debit' AND NOT starts_with(l.description, 'advertising.revenue_settlement')
             AND l.description <> 'advertising.lifetime_cap_adjustment.debit_exclusion' THEN -l.amount END)
      FROM lines l JOIN ledger_accounts a ON a.account_id = l.account_id
      WHERE a.owner_type = 'flight' AND a.owner_id = f.flight_id AND a.fund IN ('cash', 'promo')), 0) AS budget
  FROM flights f
),
grants AS (SELECT flight_id, org_id, lifetime_cap, CAST(server_balance AS DECIMAL(38,6)) AS server_balance, flight_balance,
       CAST(server_balance - flight_balance AS DECIMAL(38,6)) AS grant_cents
FROM snap WHERE lifetime_cap <> 0 AND server_balance > flight_balance),
hc AS (SELECT min(account_id) AS id FROM ledger_accounts WHERE owner_type = 'house' AND fund = 'correction'),
oc AS (SELECT owner_id AS org_id, min(account_id) AS id FROM ledger_accounts WHERE owner_type = 'organization' AND fund = 'cash' GROUP BY owner_id),
fc AS (SELECT owner_id AS flight_id, min(account_id) AS id FROM ledger_accounts WHERE owner_type = 'flight' AND fund = 'cash' GROUP BY owner_id),
g AS (
  SELECT grants.*, oc.id AS oc, fc.id AS fc,
    CASE WHEN grants.org_id IS NULL THEN 'flight has no organization' WHEN oc.id IS NULL THEN 'organization has no cash account'
         WHEN fc.id IS NULL THEN 'flight has no cash account' WHEN (SELECT id FROM hc) IS NULL THEN 'house correction account missing' END AS error
  FROM grants LEFT JOIN oc ON oc.org_id = grants.org_id LEFT JOIN fc ON fc.flight_id = grants.flight_id
)
SELECT flight_id, 1 AS step, (SELECT id FROM hc) AS account_id, 'debit' AS side, CAST(grant_cents AS DECIMAL(38,10)) AS amount,
       CAST(NULL AS VARCHAR) AS error FROM g WHERE error IS NULL
UNION ALL SELECT flight_id, 1, oc, 'credit', CAST(grant_cents AS DECIMAL(38,10)), NULL FROM g WHERE error IS NULL
UNION ALL SELECT flight_id, 2, oc, 'debit', CAST(floor(grant_cents) AS DECIMAL(38,10)), NULL FROM g WHERE error IS NULL AND floor(grant_cents) <> 0
UNION ALL SELECT flight_id, 2, fc, 'credit', CAST(floor(grant_cents) AS DECIMAL(38,10)), NULL FROM g WHERE error IS NULL AND floor(grant_cents) <> 0
UNION ALL SELECT flight_id, 0, NULL, NULL, NULL, error FROM g WHERE error IS NOT NULL
