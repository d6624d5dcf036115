-- Lifetime cap implied by the cash account's transfers, beside the stored cap and revenue.
SELECT f.flight_id,
  CAST(trunc(coalesce((SELECT sum(l.amount) FROM journal_lines l JOIN ledger_accounts a ON a.account_id = l.account_id
         WHERE a.owner_type = 'flight' AND a.owner_id = f.flight_id AND a.fund = 'cash' AND l.side = 'credit'
         AND (contains(l.description, 'Transferred from Organization') OR contains(l.description, 'pretransfer.cash_overage')
              OR contains(l.description, 'whole_dollar_correction'))), 0)) AS BIGINT)
  - CAST(trunc(coalesce((SELECT sum(l.amount) FROM journal_lines l JOIN ledger_accounts a ON a.account_id = l.account_id
         WHERE a.owner_type = 'flight' AND a.owner_id = f.flight_id AND a.fund = 'cash' AND l.side = 'debit'
         AND contains(l.description, 'Transferred from Advertising::Flight')), 0)) AS BIGINT) AS expected_cap,
  f.lifetime_cap, f.stored_revenue
FROM flights f
