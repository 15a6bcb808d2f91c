SELECT received_seq, event_id, event_time,
       CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS event_time_ts,
       event_type, order_id, payload_json
FROM event_messages
