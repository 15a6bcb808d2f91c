-- uses: union_events
SELECT event_type, event_time, original_order_id, original_review_id FROM union_events
