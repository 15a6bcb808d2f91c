-- uses: checked_messages, decoded_messages, accepted_events
-- One row per order: the per-event upsert replayed in received_seq order.
SELECT order_id,
       arg_min(customer_id, received_seq) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
       arg_min(seller_id, received_seq) FILTER (WHERE seller_id IS NOT NULL) AS seller_id,
       arg_min(product_id, received_seq) FILTER (WHERE product_id IS NOT NULL) AS product_id,
       arg_min(customer_state, received_seq) FILTER (WHERE customer_state IS NOT NULL) AS customer_state,
       arg_max(status, received_seq) AS status,
       CASE WHEN arg_min(event_type, received_seq) = 'ORDER_CREATED' THEN arg_min(event_time, received_seq) END
           AS order_purchase_timestamp,
       arg_max(event_time, received_seq) FILTER (WHERE event_type = 'PAYMENT_APPROVED') AS order_approved_at,
       arg_max(event_time, received_seq) FILTER (WHERE event_type = 'SELLER_SHIPPING_DEADLINE_SET') AS shipping_limit_date,
       arg_max(event_time, received_seq) FILTER (WHERE event_type = 'SHIPPED_TO_CARRIER') AS order_delivered_carrier_date,
       arg_max(event_time, received_seq) FILTER (WHERE event_type = 'DELIVERED_TO_CUSTOMER') AS order_delivered_customer_date,
       arg_min(estimated_delivery_date, received_seq) FILTER (WHERE estimated_delivery_date IS NOT NULL)
           AS order_estimated_delivery_date,
       arg_max_null(payment_type, received_seq) FILTER (WHERE event_type = 'PAYMENT_APPROVED') AS payment_type,
       arg_max_null(payment_value, received_seq) FILTER (WHERE event_type = 'PAYMENT_APPROVED') AS payment_value,
       arg_min(total_price, received_seq) FILTER (WHERE total_price IS NOT NULL) AS total_price,
       arg_min(total_freight, received_seq) FILTER (WHERE total_freight IS NOT NULL) AS total_freight,
       arg_max_null(review_score, received_seq) FILTER (WHERE event_type = 'REVIEW_CREATED') AS review_score,
       arg_max(event_time, received_seq) AS last_event_time
FROM accepted_events
GROUP BY order_id
