-- uses: checked_messages, decoded_messages, accepted_events, order_state_corrected
SELECT d.backlog_date, count(o.order_id) AS open_orders,
       count(o.order_id) FILTER (WHERE NOT coalesce(o.handed <= d.backlog_date, false)) AS awaiting_handover,
       count(o.order_id) FILTER (WHERE coalesce(o.handed <= d.backlog_date, false)) AS in_transit,
       count(o.order_id) FILTER (WHERE o.due <= d.backlog_date) AS overdue
FROM (SELECT CAST(unnest(generate_series(min(CAST(order_purchase_timestamp AS DATE)), max(CAST(order_purchase_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS backlog_date
      FROM order_state_corrected WHERE order_purchase_timestamp IS NOT NULL AND status <> 'TERMINATED') d
LEFT JOIN (SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS bought, CAST(order_delivered_carrier_date AS DATE) AS handed,
                  CAST(order_delivered_customer_date AS DATE) AS done, CAST(order_estimated_delivery_date AS DATE) AS due
           FROM order_state_corrected WHERE order_purchase_timestamp IS NOT NULL AND status <> 'TERMINATED') o
  ON o.bought <= d.backlog_date AND (o.done IS NULL OR o.done > d.backlog_date)
GROUP BY d.backlog_date
