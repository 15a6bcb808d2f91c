-- uses: order_state
SELECT order_id, payment_type, payment_value, review_score FROM order_state
