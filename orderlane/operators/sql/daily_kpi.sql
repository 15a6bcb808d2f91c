-- uses: delivery_features, daily_created, daily_delivered
-- Both day counts full-joined, zero-filled, with the NULL day dropped.
SELECT coalesce(c.event_date, d.event_date) AS event_date,
       coalesce(c.orders_created, 0) AS orders_created,
       coalesce(d.orders_delivered, 0) AS orders_delivered,
       coalesce(d.late_deliveries, 0) AS late_deliveries
FROM daily_created c
FULL OUTER JOIN daily_delivered d ON c.event_date = d.event_date
WHERE coalesce(c.event_date, d.event_date) IS NOT NULL
ORDER BY event_date DESC
