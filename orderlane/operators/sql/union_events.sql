-- uses: source_order_events, source_review_events
SELECT event_type, event_time, order_id, original_order_id, original_review_id FROM source_order_events
UNION ALL
SELECT event_type, event_time, order_id, original_order_id, original_review_id FROM source_review_events
