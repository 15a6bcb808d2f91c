-- uses: order_state
SELECT order_id, customer_id, seller_id, status, last_event_time, payment_value, review_score,
       CAST(row_number() OVER (ORDER BY last_event_time DESC NULLS LAST, order_id) AS INTEGER) AS rank
FROM order_state
QUALIFY rank <= 50
