-- uses: delivery_features
SELECT seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE is_late = 1) AS late_deliveries,
       avg(delivery_days) AS avg_delivery_days
FROM delivery_features
WHERE delivered_ts IS NOT NULL
GROUP BY seller_id
ORDER BY late_deliveries DESC, delivered_orders DESC, seller_id
