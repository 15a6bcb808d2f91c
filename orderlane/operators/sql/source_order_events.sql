-- uses: order_payloads_full
-- Milestone and termination events of every enriched order row.
SELECT x.e.event_type AS event_type, x.e.event_time AS event_time,
       p_order_id AS order_id, order_id AS original_order_id, CAST(NULL AS VARCHAR) AS original_review_id,
       x.e.payment_type AS payment_type, x.e.payment_value AS payment_value,
       x.e.payment_installments AS payment_installments, x.e.terminal_status AS terminal_status,
       CAST(NULL AS INTEGER) AS review_score,
       p_customer_id, p_seller_id, p_product_id, customer_state AS p_customer_state, total_price AS p_total_price,
       total_freight AS p_total_freight, p_estimated_delivery_date
FROM (
    SELECT p.*, unnest([
        {'event_type': 'ORDER_CREATED', 'event_time': t.purchase, 'payment_type': NULL, 'payment_value': NULL,
         'payment_installments': NULL, 'terminal_status': NULL},
        {'event_type': 'PAYMENT_APPROVED', 'event_time': t.approved, 'payment_type': p.payment_type,
         'payment_value': p.payment_value, 'payment_installments': p.payment_installments, 'terminal_status': NULL},
        {'event_type': 'SELLER_SHIPPING_DEADLINE_SET', 'event_time': p.shipping_limit_date, 'payment_type': NULL,
         'payment_value': NULL, 'payment_installments': NULL, 'terminal_status': NULL},
        {'event_type': 'SHIPPED_TO_CARRIER', 'event_time': t.carrier, 'payment_type': NULL, 'payment_value': NULL,
         'payment_installments': NULL, 'terminal_status': NULL},
        {'event_type': 'DELIVERED_TO_CUSTOMER', 'event_time': t.delivered, 'payment_type': NULL, 'payment_value': NULL,
         'payment_installments': NULL, 'terminal_status': NULL},
        {'event_type': 'ORDER_TERMINATED',
         'event_time': CASE WHEN p.order_status IN ('canceled', 'unavailable') THEN t.purchase END,
         'payment_type': NULL, 'payment_value': NULL, 'payment_installments': NULL, 'terminal_status': p.order_status}
    ]) AS e
    FROM order_payloads_full p,
         LATERAL (SELECT
            CASE WHEN regexp_full_match(p.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(p.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase,
            CASE WHEN regexp_full_match(p.order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(p.order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved,
            CASE WHEN regexp_full_match(p.order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(p.order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS carrier,
            CASE WHEN regexp_full_match(p.order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(p.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered) t
) x
WHERE x.e.event_time IS NOT NULL
