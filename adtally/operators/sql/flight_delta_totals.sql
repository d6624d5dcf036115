-- Accrued revenue in cents and number of deltas per flight present in the deltas.
SELECT flight_id, CAST(100 * sum(revenue) AS DECIMAL(38,6)) AS revenue_cents, count(*) AS deltas
FROM revenue_deltas GROUP BY flight_id
