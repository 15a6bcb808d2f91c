-- uses: source_fold_events
-- Order state folded in the log's order (time, then type). Ties within an order in time and type
-- carry equal values except for two reviews stamped alike, whose score either may win.
SELECT order_id,
       arg_min(customer_id, (event_time, event_type)) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
       arg_min(seller_id, (event_time, event_type)) FILTER (WHERE seller_id IS NOT NULL) AS seller_id,
       arg_min(product_id, (event_time, event_type)) FILTER (WHERE product_id IS NOT NULL) AS product_id,
       arg_min(customer_state, (event_time, event_type)) FILTER (WHERE customer_state IS NOT NULL) AS customer_state,
       CASE arg_max(event_type, (event_time, event_type))
            WHEN 'ORDER_CREATED' THEN 'CREATED' WHEN 'PAYMENT_APPROVED' THEN 'APPROVED'
            WHEN 'SELLER_SHIPPING_DEADLINE_SET' THEN 'SELLER_DEADLINE_SET' WHEN 'SHIPPED_TO_CARRIER' THEN 'SHIPPED'
            WHEN 'DELIVERED_TO_CUSTOMER' THEN 'DELIVERED' WHEN 'ORDER_TERMINATED' THEN 'TERMINATED'
            ELSE 'EVENT_RECEIVED' END AS status,
       CASE WHEN arg_min(event_type, (event_time, event_type)) = 'ORDER_CREATED' THEN min(event_time) END
           AS order_purchase_timestamp,
       max(event_time) FILTER (WHERE event_type = 'PAYMENT_APPROVED') AS order_approved_at,
       max(event_time) FILTER (WHERE event_type = 'SELLER_SHIPPING_DEADLINE_SET') AS shipping_limit_date,
       max(event_time) FILTER (WHERE event_type = 'SHIPPED_TO_CARRIER') AS order_delivered_carrier_date,
       max(event_time) FILTER (WHERE event_type = 'DELIVERED_TO_CUSTOMER') AS order_delivered_customer_date,
       arg_min(estimated_delivery_date, (event_time, event_type)) FILTER (WHERE estimated_delivery_date IS NOT NULL)
           AS order_estimated_delivery_date,
       arg_max_null(payment_type, event_time) FILTER (WHERE event_type = 'PAYMENT_APPROVED') AS payment_type,
       arg_max_null(payment_value, event_time) FILTER (WHERE event_type = 'PAYMENT_APPROVED') AS payment_value,
       arg_min(total_price, (event_time, event_type)) FILTER (WHERE total_price IS NOT NULL) AS total_price,
       arg_min(total_freight, (event_time, event_type)) FILTER (WHERE total_freight IS NOT NULL) AS total_freight,
       arg_max_null(review_score, event_time) FILTER (WHERE event_type = 'REVIEW_CREATED') AS review_score,
       max(event_time) AS last_event_time
FROM source_fold_events
GROUP BY order_id
