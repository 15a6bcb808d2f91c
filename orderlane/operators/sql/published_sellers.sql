-- uses: seller_performance
SELECT seller_id, delivered_orders, late_deliveries, coalesce(avg_delivery_days, 0.0) AS avg_delivery_days
FROM seller_performance
ORDER BY late_deliveries DESC, delivered_orders DESC, seller_id
LIMIT 500
