-- Accrued revenue in cents per flight over all time.
SELECT f.flight_id,
       CAST(100 * coalesce((SELECT sum(d.revenue) FROM revenue_deltas d WHERE d.flight_id = f.flight_id), 0)
            AS DECIMAL(38,6)) AS revenue_cents
FROM flights f
