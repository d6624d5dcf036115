-- Per flight: owners, accrued revenue, ledger flight balance and server balance under the cap.
WITH acc AS (
  SELECT a.owner_id AS flight_id, a.fund,
         coalesce((SELECT sum(CASE WHEN l.side = 'credit' THEN l.amount WHEN l.side = 'debit' THEN -l.amount END)
                   FROM journal_lines l WHERE l.account_id = a.account_id), 0) AS bal
  FROM ledger_accounts a WHERE a.owner_type = 'flight' AND a.fund IN ('cash', 'promo')
), fb AS (
  SELECT acc.flight_id,
    sum(CAST(trunc(acc.bal - CASE WHEN acc.fund = 'cash' THEN coalesce(f.unsettled_cash, 0)
                                  ELSE coalesce(f.unsettled_promo, 0) END) AS BIGINT)) AS flight_balance
  FROM acc JOIN flights f ON f.flight_id = acc.flight_id GROUP BY acc.flight_id
), rev AS (
  SELECT f.flight_id, 100 * coalesce((SELECT sum(d.revenue) FROM revenue_deltas d WHERE d.flight_id = f.flight_id), 0) AS r
  FROM flights f
)
SELECT f.flight_id, f.campaign_id, c.org_id, f.external_id, f.lifetime_cap,
       CAST(rev.r AS DECIMAL(38,6)) AS revenue_cents,
       CAST(coalesce(fb.flight_balance, 0) AS BIGINT) AS flight_balance,
       CAST(f.lifetime_cap - rev.r AS DECIMAL(38,6)) AS server_balance
FROM flights f LEFT JOIN campaigns c ON c.campaign_id = f.campaign_id
JOIN rev ON rev.flight_id = f.flight_id LEFT JOIN fb ON fb.flight_id = f.flight_id
