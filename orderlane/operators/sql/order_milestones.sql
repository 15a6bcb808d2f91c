-- uses: order_state
SELECT order_id, order_approved_at, shipping_limit_date, order_delivered_carrier_date, order_delivered_customer_date
FROM order_state
