-- uses: checked_messages, decoded_messages, accepted_events
SELECT order_id, change_no, min(status) AS status, min(received_seq) AS first_seq, arg_min(event_time, received_seq) AS valid_from,
       lead(arg_min(event_time, received_seq)) OVER (PARTITION BY order_id ORDER BY change_no) AS valid_to, count(*) AS event_count
FROM (SELECT *, count(*) FILTER (WHERE changed) OVER (PARTITION BY order_id ORDER BY received_seq) AS change_no
      FROM (SELECT order_id, received_seq, event_time, status,
                   status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY received_seq) AS changed
            FROM accepted_events))
GROUP BY order_id, change_no
