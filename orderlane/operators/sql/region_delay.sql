-- uses: order_state, delivery_features
SELECT s.customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE f.is_late = 1) AS late_deliveries,
       avg(f.delivery_days) AS avg_delivery_days
FROM delivery_features f JOIN order_state s USING (order_id)
WHERE f.delivered_ts IS NOT NULL
GROUP BY s.customer_state
