-- Two lines for each adjustment request in the ledger inbox that can be met.
WITH req AS (
  SELECT request_id, org_id, fund, amount, description FROM ledger_inbox WHERE kind = 'adjustment'
), acc AS (
  SELECT r.*, (SELECT min(account_id) FROM ledger_accounts a WHERE a.owner_type = 'organization'
               AND a.owner_id = r.org_id AND a.fund = r.fund) AS org_acc,
         (SELECT min(account_id) FROM ledger_accounts a WHERE a.owner_type = 'house' AND a.fund = r.fund) AS house_acc
  FROM req r
), ok AS (
  SELECT * FROM acc WHERE amount <> 0 AND NOT (fund = 'cash' AND amount < 0) AND org_acc IS NOT NULL
    AND house_acc IS NOT NULL
)
SELECT request_id, CASE WHEN amount > 0 THEN house_acc ELSE org_acc END AS account_id, 'debit' AS side,
       CAST(abs(amount) AS DECIMAL(20,10)) AS amount, description FROM ok
UNION ALL
SELECT request_id, CASE WHEN amount > 0 THEN org_acc ELSE house_acc END, 'credit', CAST(abs(amount) AS DECIMAL(20,10)),
       description FROM ok
