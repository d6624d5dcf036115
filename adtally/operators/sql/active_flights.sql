-- Flights whose delta revenue since 2024-03-01 sums above zero.
SELECT flight_id, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue_dollars
FROM revenue_deltas WHERE created_at >= TIMESTAMP '2024-03-01 00:00:00'
GROUP BY flight_id HAVING sum(revenue) > 0
