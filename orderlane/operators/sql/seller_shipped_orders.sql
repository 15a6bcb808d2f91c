-- uses: order_state
SELECT coalesce(seller_id, '') AS seller_id, count(order_delivered_carrier_date) AS shipped_orders
FROM order_state GROUP BY 1
