-- uses: order_state_from_sources
SELECT CAST(order_purchase_timestamp AS DATE) AS created_date,
       CAST(order_delivered_customer_date AS DATE) AS delivered_date,
       order_delivered_customer_date IS NOT NULL AS delivered,
       CASE WHEN order_estimated_delivery_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
                 AND order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS is_late
FROM order_state_from_sources
