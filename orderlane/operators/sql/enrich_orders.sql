-- uses: payment_summary, item_summary, translate_categories
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       ps.payment_value, ps.payment_type, ps.payment_installments,
       i.seller_id, i.product_id, i.shipping_limit_date, i.item_count, i.total_price, i.total_freight,
       b.customer_unique_id, b.customer_city, b.customer_state, s.seller_city, s.seller_state,
       t.product_category_name, t.product_category_english
FROM shop_orders o
LEFT JOIN payment_summary ps ON ps.order_id = o.order_id
LEFT JOIN item_summary i ON i.order_id = o.order_id
LEFT JOIN buyers b ON b.customer_id = o.customer_id
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN translate_categories t ON t.product_id = i.product_id
