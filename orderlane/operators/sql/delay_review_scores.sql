-- uses: checked_messages, decoded_messages, accepted_events, order_state
SELECT CAST(datediff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER) AS days_late,
       count(*) AS delivered_orders, count(review_score) AS reviewed_orders, avg(review_score) AS avg_review_score
FROM order_state
WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1
