-- uses: order_state
SELECT order_id,
       coalesce(seller_id, '') AS seller_id,
       order_purchase_timestamp AS created_ts,
       order_delivered_customer_date AS delivered_ts,
       order_estimated_delivery_date AS estimated_ts,
       CAST(order_purchase_timestamp AS DATE) AS created_date,
       CAST(order_delivered_customer_date AS DATE) AS delivered_date,
       CAST(datediff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER)
           AS delivery_days,
       CASE WHEN order_estimated_delivery_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
                 AND order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END AS is_late
FROM order_state
