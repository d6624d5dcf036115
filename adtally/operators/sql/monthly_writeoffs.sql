-- Write-off credits on flight accounts per business year, month and flight.
SELECT CAST(year(l.entry_date) AS INTEGER) AS year, CAST(month(l.entry_date) AS INTEGER) AS month,
       a.owner_id AS flight_id, CAST(sum(l.amount) AS DECIMAL(38,10)) AS writeoff_cents
FROM journal_lines l JOIN ledger_accounts a ON a.account_id = l.account_id
WHERE l.side = 'credit' AND a.owner_type = 'flight'
  AND (ends_with(l.description, 'nightly.cash_overage') OR ends_with(l.description, 'monthly_promo_overage')
       OR ends_with(l.description, 'whole_dollar_correction'))
GROUP BY 1, 2, 3
