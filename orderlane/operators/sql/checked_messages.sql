-- Every received message with its parsed time, payload check and reject reason.
SELECT m.*,
       CASE WHEN m.event_id IS NULL OR NOT regexp_matches(m.event_id, '\S') THEN 'missing_event_id'
            WHEN t.event_time_ts IS NULL THEN 'bad_event_time'
            WHEN m.event_type IS NULL OR NOT regexp_matches(m.event_type, '\S') THEN 'missing_event_type'
            WHEN m.order_id IS NULL OR NOT regexp_matches(m.order_id, '\S') THEN 'missing_order_id'
            WHEN NOT t.payload_ok THEN 'bad_payload'
       END AS reject_reason,
       t.event_time_ts,
       t.payload_ok
FROM event_messages m,
     LATERAL (SELECT
         CASE WHEN regexp_full_match(m.event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(m.event_time, '%Y-%m-%d %H:%M:%S') END AS event_time_ts,
         (m.payload_json IS NULL
          OR coalesce(json_type(try_cast(m.payload_json AS JSON)) = 'OBJECT', false)) AS payload_ok) t
