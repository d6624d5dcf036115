-- Every ledger line on the flights of the campaign with the smallest external id.
SELECT f.flight_id, l.amount, l.side, a.fund, l.description, l.entry_date, l.created_at, l.line_id
FROM journal_lines l
JOIN ledger_accounts a ON a.account_id = l.account_id AND a.owner_type = 'flight'
JOIN flights f ON f.flight_id = a.owner_id
WHERE f.campaign_id IN (SELECT campaign_id FROM campaigns
                        WHERE external_id = (SELECT min(external_id) FROM campaigns))
ORDER BY l.created_at DESC
