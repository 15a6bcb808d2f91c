-- uses: event_archive
SELECT order_id,
       list({'event_id': event_id, 'event_time': event_time, 'event_type': event_type,
             'received_seq': received_seq, 'payload_json': payload_json} ORDER BY received_seq) AS events,
       arg_max(event_time, received_seq) AS last_event_time,
       arg_max(event_type, received_seq) AS last_event_type
FROM event_archive
GROUP BY order_id
