-- Spend above budget per flight and month (Jan-Apr 2024) for organizations in regions 1..60.
WITH months AS (
  SELECT CAST(m AS DATE) AS s, CAST(m + INTERVAL 1 MONTH AS DATE) AS e
  FROM (VALUES (DATE '2024-01-01'), (DATE '2024-02-01'), (DATE '2024-03-01'), (DATE '2024-04-01')) v(m)
), orgs AS (
  SELECT org_id, list_sort(region_ids) AS regions FROM organizations
  WHERE len(list_intersect(region_ids, range(1, 61)::INTEGER[])) > 0
), fl AS (
  SELECT o.org_id, o.regions, f.flight_id FROM flights f JOIN campaigns c ON c.campaign_id = f.campaign_id
  JOIN orgs o ON o.org_id = c.org_id
), p AS (
  SELECT a.owner_id AS flight_id, a.fund, l.side, l.amount, l.description, l.entry_date
  FROM journal_lines l JOIN ledger_accounts a ON a.account_id = l.account_id
  WHERE a.owner_type = 'flight' AND a.fund IN ('cash', 'promo')
), t AS (
  SELECT fl.org_id, fl.regions, fl.flight_id, m.s AS month,
    CAST(trunc(coalesce((SELECT sum(CASE WHEN side = 'credit' THEN amount ELSE -amount END) FROM p
           WHERE p.flight_id = fl.flight_id AND p.fund = 'cash' AND p.entry_date <= m.s), 0)) AS BIGINT)
    + CAST(trunc(coalesce((SELECT sum(CASE WHEN side = 'credit' THEN amount ELSE -amount END) FROM p
           WHERE p.flight_id = fl.flight_id AND p.fund = 'promo' AND p.entry_date <= m.s), 0)) AS BIGINT) AS opening,
    CAST(trunc(coalesce((SELECT sum(amount) FROM p WHERE p.flight_id = fl.flight_id AND p.fund = 'cash'
           AND p.side = 'credit' AND contains(p.description, 'Transferred from Organization')
           AND p.entry_date >= m.s AND p.entry_date < m.e), 0)) AS BIGINT) AS tin,
    CAST(trunc(coalesce((SELECT sum(amount) FROM p WHERE p.flight_id = fl.flight_id AND p.fund = 'cash'
           AND p.side = 'debit' AND contains(p.description, 'Transferred from Advertising::Flight')
           AND p.entry_date >= m.s AND p.entry_date < m.e), 0)) AS BIGINT) AS tout,
    CAST(trunc(coalesce((SELECT sum(d.revenue) FROM revenue_deltas d WHERE d.flight_id = fl.flight_id
           AND d.created_at >= m.s AND d.created_at < m.e), 0)) AS BIGINT) * 100 AS spend
  FROM fl, months m
)
SELECT org_id, regions, flight_id, month, opening, opening + tin - tout AS budget, spend,
       greatest(spend - (opening + tin - tout), 0) AS overage
FROM t
