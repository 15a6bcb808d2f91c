-- uses: checked_messages, decoded_messages
-- Accepted messages, one per event_id (lowest received_seq), with decoded payloads and status.
SELECT d.* EXCLUDE (event_time, event_time_ts, reject_reason, payload_ok),
       d.event_time_ts AS event_time,
       CASE d.event_type
            WHEN 'ORDER_CREATED' THEN 'CREATED'
            WHEN 'PAYMENT_APPROVED' THEN 'APPROVED'
            WHEN 'SELLER_SHIPPING_DEADLINE_SET' THEN 'SELLER_DEADLINE_SET'
            WHEN 'SHIPPED_TO_CARRIER' THEN 'SHIPPED'
            WHEN 'DELIVERED_TO_CUSTOMER' THEN 'DELIVERED'
            WHEN 'ORDER_TERMINATED' THEN 'TERMINATED'
            ELSE 'EVENT_RECEIVED'
       END AS status
FROM decoded_messages d
WHERE d.reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY d.event_id ORDER BY d.received_seq) = 1
