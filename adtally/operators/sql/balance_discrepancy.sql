-- Remaining server budget against available cash plus 2024-02-01's pre-transfer spend.
WITH cash AS (
  SELECT a.owner_id AS flight_id,
    CAST(trunc(coalesce((SELECT sum(CASE WHEN l.side = 'credit' THEN l.amount WHEN l.side = 'debit' THEN -l.amount END)
                   FROM journal_lines l WHERE l.account_id = a.account_id), 0) - coalesce(f.unsettled_cash, 0)) AS BIGINT) AS ac,
    CAST(trunc(coalesce((SELECT sum(l.amount) FROM journal_lines l WHERE l.account_id = a.account_id
                   AND l.side = 'debit' AND regexp_matches(l.description, 'pretransfer.cash_spent')
                   AND l.entry_date = DATE '2024-02-01'), 0)) AS BIGINT) AS add_back
  FROM ledger_accounts a JOIN flights f ON f.flight_id = a.owner_id
  WHERE a.owner_type = 'flight' AND a.fund = 'cash'
), rev AS (
  SELECT f.flight_id, CAST(trunc(100 * coalesce((SELECT sum(d.revenue) FROM revenue_deltas d
                                                 WHERE d.flight_id = f.flight_id), 0)) AS BIGINT) AS r
  FROM flights f
)
SELECT f.flight_id, f.lifetime_cap, rev.r AS revenue_cents, f.lifetime_cap - rev.r AS remaining,
       coalesce(cash.ac, 0) AS available_cash, coalesce(cash.add_back, 0) AS add_back,
       (f.lifetime_cap - rev.r) - (coalesce(cash.ac, 0) + coalesce(cash.add_back, 0)) AS discrepancy
FROM flights f JOIN rev ON rev.flight_id = f.flight_id LEFT JOIN cash ON cash.flight_id = f.flight_id
