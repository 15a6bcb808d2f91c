-- uses: master_event_stream
SELECT seq, event_time, event_type, order_id FROM master_event_stream WHERE seq <= 1000
