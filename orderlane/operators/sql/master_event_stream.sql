-- uses: union_events
-- Positions are fixed only up to ties in (time, type, order), so event ids are left out.
SELECT row_number() OVER (ORDER BY event_time, event_type, order_id NULLS LAST) AS seq,
       event_time, event_type, order_id
FROM union_events
