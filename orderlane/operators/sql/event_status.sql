SELECT received_seq, event_type,
       CASE event_type
            WHEN 'ORDER_CREATED' THEN 'CREATED'
            WHEN 'PAYMENT_APPROVED' THEN 'APPROVED'
            WHEN 'SELLER_SHIPPING_DEADLINE_SET' THEN 'SELLER_DEADLINE_SET'
            WHEN 'SHIPPED_TO_CARRIER' THEN 'SHIPPED'
            WHEN 'DELIVERED_TO_CUSTOMER' THEN 'DELIVERED'
            WHEN 'ORDER_TERMINATED' THEN 'TERMINATED'
            ELSE 'EVENT_RECEIVED'
       END AS status
FROM event_messages
