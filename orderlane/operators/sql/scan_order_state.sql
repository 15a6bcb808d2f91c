-- uses: order_state
SELECT order_id, seller_id, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date
FROM order_state
