-- Each plan row with balance and budget recomputed after its correction lines.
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
plan AS (
  SELECT s.flight_id, s.external_id,
         CASE WHEN CAST(trunc(sb.budget) AS BIGINT) > CAST(trunc(s.revenue_cents) AS BIGINT) + s.flight_balance
              THEN 'decrease' ELSE 'increase' END AS direction,
         CAST(trunc(sb.budget) AS BIGINT) AS current_cents,
         CAST(trunc(s.revenue_cents) AS BIGINT) + s.flight_balance AS accurate_cents
  FROM snap s JOIN sb ON sb.flight_id = s.flight_id
  WHERE CAST(trunc(sb.budget) AS BIGINT) <> CAST(trunc(s.revenue_cents) AS BIGINT) + s.flight_balance
), planx AS (
  SELECT flight_id, external_id, direction, current_cents, accurate_cents, abs(current_cents - accurate_cents) AS amount_cents,
         CAST(ceil(accurate_cents / 100.0) * 100 AS BIGINT) AS new_cap_cents,
         CAST(ceil(accurate_cents / 100.0) * 100 AS BIGINT) - accurate_cents AS rounding_cents
  FROM plan
),
hc AS (SELECT min(account_id) AS id FROM ledger_accounts WHERE owner_type = 'house' AND fund = 'correction'),
fc AS (SELECT owner_id AS flight_id, min(account_id) AS id FROM ledger_accounts WHERE owner_type = 'flight' AND fund = 'cash' GROUP BY owner_id),
ent AS (
  SELECT p.flight_id, 1 AS step, (SELECT id FROM hc) AS account_id, 'debit' AS side, p.amount_cents AS amount,
         CASE WHEN p.direction = 'decrease' THEN 'advertising.lifetime_cap_adjustment.credit_exclusion'
              ELSE 'advertising.lifetime_cap_adjustment.offset' END AS description FROM planx p JOIN fc ON fc.flight_id = p.flight_id
  UNION ALL
  SELECT p.flight_id, 1, fc.id, 'credit', p.amount_cents,
         CASE WHEN p.direction = 'decrease' THEN 'advertising.lifetime_cap_adjustment.credit_exclusion'
              ELSE 'advertising.lifetime_cap_adjustment.offset' END FROM planx p JOIN fc ON fc.flight_id = p.flight_id
  UNION ALL
  SELECT p.flight_id, 2, fc.id, 'debit', p.amount_cents,
         CASE WHEN p.direction = 'decrease' THEN 'advertising.lifetime_cap_adjustment.offset'
              ELSE 'advertising.lifetime_cap_adjustment.debit_exclusion' END FROM planx p JOIN fc ON fc.flight_id = p.flight_id
  UNION ALL
  SELECT p.flight_id, 2, (SELECT id FROM hc), 'credit', p.amount_cents,
         CASE WHEN p.direction = 'decrease' THEN 'advertising.lifetime_cap_adjustment.offset'
              ELSE 'advertising.lifetime_cap_adjustment.debit_exclusion' END FROM planx p JOIN fc ON fc.flight_id = p.flight_id
  UNION ALL
  SELECT p.flight_id, 3, (SELECT id FROM hc), 'debit', p.rounding_cents, 'advertising.whole_dollar_correction'
  FROM planx p JOIN fc ON fc.flight_id = p.flight_id WHERE p.rounding_cents > 0
  UNION ALL
  SELECT p.flight_id, 3, fc.id, 'credit', p.rounding_cents, 'advertising.whole_dollar_correction'
  FROM planx p JOIN fc ON fc.flight_id = p.flight_id WHERE p.rounding_cents > 0
),
lines2 AS (SELECT account_id, side, amount, description FROM journal_lines
                UNION ALL SELECT account_id, side, amount, description FROM ent),
acc2 AS (
  SELECT a.owner_id AS flight_id, a.fund,
         coalesce((SELECT sum(CASE WHEN l.side = 'credit' THEN l.amount WHEN l.side = 'debit' THEN -l.amount END)
                   FROM lines2 l WHERE l.account_id = a.account_id), 0) AS bal
  FROM ledger_accounts a WHERE a.owner_type = 'flight' AND a.fund IN ('cash', 'promo')
), fb2 AS (
  SELECT acc2.flight_id,
    sum(CAST(trunc(acc2.bal - CASE WHEN acc2.fund = 'cash' THEN coalesce(f.unsettled_cash, 0)
                                  ELSE coalesce(f.unsettled_promo, 0) END) AS BIGINT)) AS flight_balance
  FROM acc2 JOIN flights f ON f.flight_id = acc2.flight_id GROUP BY acc2.flight_id
), rev2 AS (
  SELECT f.flight_id, 100 * coalesce((SELECT sum(d.revenue) FROM revenue_deltas d WHERE d.flight_id = f.flight_id), 0) AS r
  FROM flights f
), snap2 AS (
  SELECT f.flight_id, f.campaign_id, c.org_id, f.external_id, f.lifetime_cap, rev2.r AS revenue_cents,
         CAST(coalesce(fb2.flight_balance, 0) AS BIGINT) AS flight_balance, f.lifetime_cap - rev2.r AS server_balance
  FROM flights f LEFT JOIN campaigns c ON c.campaign_id = f.campaign_id
  JOIN rev2 ON rev2.flight_id = f.flight_id LEFT JOIN fb2 ON fb2.flight_id = f.flight_id
), sb2 AS (
  SELECT f.flight_id, coalesce((SELECT sum(CASE
        WHEN l.side = 'credit' AND l.description <> 'advertising.lifetime_cap_adjustment.credit_exclusion' THEN l.amount
        WHEN l.side = 'debit' AND NOT starts_with(l.description, 'advertising.revenue_settlement')
             AND l.description <> 'advertising.lifetime_cap_adjustment.debit_exclusion' THEN -l.amount END)
      FROM lines2 l JOIN ledger_accounts a ON a.account_id = l.account_id
      WHERE a.owner_type = 'flight' AND a.owner_id = f.flight_id AND a.fund IN ('cash', 'promo')), 0) AS budget
  FROM flights f
)
SELECT p.*, s2.flight_balance AS final_balance, CAST(trunc(sb2.budget) AS BIGINT) AS final_budget,
       CAST(trunc(sb2.budget) AS BIGINT) - CAST(trunc(s2.revenue_cents) AS BIGINT) AS final_server_balance
FROM planx p JOIN snap2 s2 ON s2.flight_id = p.flight_id JOIN sb2 ON sb2.flight_id = p.flight_id
