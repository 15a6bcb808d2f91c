-- uses: delivery_features
SELECT order_id, seller_id, created_ts, delivered_ts, estimated_ts, delivery_days, is_late
FROM delivery_features
WHERE delivered_ts IS NOT NULL
