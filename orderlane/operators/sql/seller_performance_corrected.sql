-- uses: order_state_corrected
SELECT seller_id, count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL
                        AND order_delivered_customer_date > order_estimated_delivery_date) AS late_deliveries,
       avg(datediff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)))
           AS avg_delivery_days
FROM order_state_corrected
WHERE order_delivered_customer_date IS NOT NULL AND seller_id IS NOT NULL
GROUP BY seller_id
