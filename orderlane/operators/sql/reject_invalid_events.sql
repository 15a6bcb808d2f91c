-- uses: checked_messages
SELECT received_seq, event_id, event_type, order_id, event_time_ts, reject_reason
FROM checked_messages
