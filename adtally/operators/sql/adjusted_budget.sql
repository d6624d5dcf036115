-- Server-basis budget per flight and fund: credits that are not cap credits minus
-- debits that are neither settlements nor cap debits.
WITH p AS (
  SELECT a.owner_id AS flight_id, a.fund, l.side, l.amount, l.description
  FROM journal_lines l JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.owner_type = 'flight'
)
SELECT f.flight_id, u.fund,
  CAST(coalesce((SELECT sum(CASE
        WHEN p.side = 'credit' AND p.description <> 'advertising.lifetime_cap_adjustment.credit_exclusion' THEN p.amount
        WHEN p.side = 'debit' AND NOT starts_with(p.description, 'advertising.revenue_settlement')
             AND p.description <> 'advertising.lifetime_cap_adjustment.debit_exclusion' THEN -p.amount END)
      FROM p WHERE p.flight_id = f.flight_id AND p.fund = u.fund), 0) AS DECIMAL(38,10)) AS budget_cents
FROM flights f, (VALUES ('cash'), ('promo')) u(fund)
