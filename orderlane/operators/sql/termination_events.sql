-- uses: source_order_events
SELECT order_id, original_order_id, event_time, terminal_status
FROM source_order_events WHERE event_type = 'ORDER_TERMINATED'
