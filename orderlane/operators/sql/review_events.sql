-- uses: source_review_events
SELECT order_id, review_id, original_review_id, event_type, event_time, review_score FROM source_review_events
