-- uses: checked_messages, decoded_messages
SELECT received_seq, event_id, event_type, order_id, event_time_ts, payload_ok,
       customer_id, seller_id, product_id, customer_state, product_category, original_order_status,
       estimated_delivery_date, total_price, total_freight, item_count, payment_type, payment_value,
       payment_installments, terminal_status, review_id, review_score
FROM decoded_messages
