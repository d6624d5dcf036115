-- Organizations owning a campaign in regions 1..60, with their own balances.
WITH orgs AS (SELECT DISTINCT org_id FROM campaigns WHERE region_id BETWEEN 1 AND 60),
bal AS (
  SELECT o.org_id,
    (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(CASE WHEN l.side = 'credit' THEN l.amount
            WHEN l.side = 'debit' THEN -l.amount END), 0) END
     FROM ledger_accounts a2 LEFT JOIN journal_lines l ON l.account_id = a2.account_id
     WHERE a2.owner_type = 'organization' AND a2.owner_id = o.org_id AND a2.fund = 'cash') AS cash,
    (SELECT CASE WHEN count(*) = 0 THEN NULL ELSE coalesce(sum(CASE WHEN l.side = 'credit' THEN l.amount
            WHEN l.side = 'debit' THEN -l.amount END), 0) END
     FROM ledger_accounts a2 LEFT JOIN journal_lines l ON l.account_id = a2.account_id
     WHERE a2.owner_type = 'organization' AND a2.owner_id = o.org_id AND a2.fund = 'promo') AS promo
  FROM orgs o
)
SELECT org_id,
       CAST(floor(CAST(trunc(cash) AS BIGINT) / 100.0) AS BIGINT) AS cash_dollars,
       CAST(floor(CAST(trunc(promo) AS BIGINT) / 100.0) AS BIGINT) AS promo_dollars,
       CAST(trunc(cash) AS BIGINT) AS cash_cents, CAST(trunc(promo) AS BIGINT) AS promo_cents
FROM bal
