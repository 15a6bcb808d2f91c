-- uses: source_order_events, source_review_events
-- Log events with an order id and the payload fields the state fold reads.
SELECT event_type, event_time, order_id, p_customer_id AS customer_id, p_seller_id AS seller_id,
       p_product_id AS product_id, p_customer_state AS customer_state, p_total_price AS total_price,
       p_total_freight AS total_freight, p_estimated_delivery_date AS estimated_delivery_date,
       payment_type, payment_value, review_score
FROM source_order_events WHERE order_id IS NOT NULL
UNION ALL
SELECT event_type, event_time, order_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, review_score
FROM source_review_events WHERE order_id IS NOT NULL
