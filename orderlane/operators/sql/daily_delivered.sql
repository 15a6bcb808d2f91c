-- uses: delivery_features
SELECT delivered_date AS event_date, count(*) AS orders_delivered, count(*) FILTER (WHERE is_late = 1) AS late_deliveries
FROM delivery_features
WHERE delivered_ts IS NOT NULL
GROUP BY delivered_date
