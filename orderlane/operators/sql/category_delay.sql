-- uses: checked_messages, decoded_messages, accepted_events, order_state, delivery_features
SELECT c.product_category, count(*) AS delivered_orders, count(*) FILTER (WHERE f.is_late = 1) AS late_deliveries,
       avg(f.delivery_days) AS avg_delivery_days
FROM delivery_features f
LEFT JOIN (SELECT order_id, arg_min(product_category, received_seq) AS product_category
           FROM accepted_events WHERE product_category IS NOT NULL GROUP BY order_id) c USING (order_id)
WHERE f.delivered_ts IS NOT NULL
GROUP BY c.product_category
