-- uses: checked_messages, decoded_messages, accepted_events, order_state_corrected
-- The days needed by 95 % of a route's orders.
SELECT seller_state, customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE delivered > due) AS late_deliveries,
       avg(datediff('day', CAST(bought AS DATE), CAST(due AS DATE))) AS promised_days,
       CAST(list_sort(list(CAST(ceil(epoch(delivered - CAST(CAST(bought AS DATE) AS TIMESTAMP)) / 86400.0) AS INTEGER)))[CAST(ceil(count(*) * 95 / 100.0) AS INTEGER)]
            AS INTEGER) AS needed_days
FROM (SELECT s.seller_state, o.customer_state, o.order_purchase_timestamp AS bought, o.order_delivered_customer_date AS delivered,
             o.order_estimated_delivery_date AS due
      FROM order_state_corrected o
      LEFT JOIN (SELECT order_id, arg_min(json_extract_string(payload_json, '$.seller_state'), received_seq) AS seller_state
                 FROM accepted_events WHERE json_extract_string(payload_json, '$.seller_state') IS NOT NULL GROUP BY order_id) s USING (order_id))
WHERE bought IS NOT NULL AND delivered IS NOT NULL AND due IS NOT NULL
GROUP BY seller_state, customer_state
