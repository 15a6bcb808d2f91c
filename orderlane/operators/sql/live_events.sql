-- uses: event_feed
SELECT received_seq, event_id, event_time, event_type, order_id, payload_json,
       CAST(row_number() OVER (ORDER BY event_time DESC NULLS LAST, received_seq DESC) AS INTEGER) AS rank
FROM event_feed
QUALIFY rank <= 50
