-- uses: source_order_events
SELECT order_id, original_order_id, event_type, event_time, payment_type, payment_value, payment_installments
FROM source_order_events WHERE event_type <> 'ORDER_TERMINATED'
