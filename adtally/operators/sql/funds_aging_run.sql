-- What debits have left of each credit, oldest credits used first, and when a credit was used up.
WITH lines AS (
  SELECT l.line_id, l.account_id, a.owner_type, a.owner_id, a.fund, l.side, l.created_at, l.amount,
         sum(l.amount) OVER (PARTITION BY l.account_id, l.side ORDER BY l.created_at, l.line_id
                             ROWS UNBOUNDED PRECEDING) AS upto
  FROM journal_lines l JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.owner_type IN ('organization', 'flight') AND l.side IN ('credit', 'debit') AND l.amount > 0
), spent AS (
  SELECT account_id, sum(amount) AS total FROM lines WHERE side = 'debit' GROUP BY account_id
), credits AS (
  SELECT c.*, least(c.amount, greatest(0, coalesce(s.total, 0) - c.upto + c.amount)) AS used
  FROM lines c LEFT JOIN spent s ON s.account_id = c.account_id
  WHERE c.side = 'credit'
), paid AS (
  SELECT c.line_id, min(d.created_at) AS paid_at
  FROM credits c JOIN lines d ON d.account_id = c.account_id AND d.side = 'debit' AND d.upto >= c.upto
  GROUP BY c.line_id
)
SELECT c.line_id, c.owner_type, c.owner_id, c.fund, c.created_at, c.amount, c.used, c.amount - c.used AS remaining,
       CASE WHEN c.used = c.amount THEN greatest(c.created_at, p.paid_at) END AS used_up_at
FROM credits c LEFT JOIN paid p ON p.line_id = c.line_id
