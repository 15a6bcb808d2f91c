SELECT order_id,
       arg_min(seller_id, order_item_id) FILTER (WHERE seller_id IS NOT NULL) AS seller_id,
       arg_min(product_id, order_item_id) FILTER (WHERE product_id IS NOT NULL) AS product_id,
       min(CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END) AS shipping_limit_date,
       count(order_item_id) AS item_count,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_price,
       CAST(coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_freight
FROM order_lines
GROUP BY order_id
