-- One row per check, also where nothing is wrong.
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, 'invalid_time' AS fault, count(*) AS row_count FROM shop_orders
WHERE order_purchase_timestamp IS NOT NULL AND NOT coalesce(regexp_full_match(order_purchase_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, 'invalid_time' AS fault, count(*) AS row_count FROM shop_orders
WHERE order_approved_at IS NOT NULL AND NOT coalesce(regexp_full_match(order_approved_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(order_approved_at AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, 'invalid_time' AS fault, count(*) AS row_count FROM shop_orders
WHERE order_delivered_carrier_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_delivered_carrier_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, 'invalid_time' AS fault, count(*) AS row_count FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_delivered_customer_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(order_delivered_customer_date AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, 'invalid_time' AS fault, count(*) AS row_count FROM shop_orders
WHERE order_estimated_delivery_date IS NOT NULL AND NOT coalesce(regexp_full_match(order_estimated_delivery_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'order_lines' AS table_name, 'shipping_limit_date' AS column_name, 'invalid_time' AS fault, count(*) AS row_count FROM order_lines
WHERE shipping_limit_date IS NOT NULL AND NOT coalesce(regexp_full_match(shipping_limit_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(shipping_limit_date AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 'invalid_time' AS fault, count(*) AS row_count FROM order_reviews
WHERE review_creation_date IS NOT NULL AND NOT coalesce(regexp_full_match(review_creation_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(review_creation_date AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'invalid_time' AS fault, count(*) AS row_count FROM order_reviews
WHERE review_answer_timestamp IS NOT NULL AND NOT coalesce(regexp_full_match(review_answer_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(review_answer_timestamp AS TIMESTAMP) IS NOT NULL, false)
UNION ALL
SELECT 'shop_orders', 'customer_id', 'unmatched', count(*) FROM shop_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'order_id', 'unmatched', count(*) FROM order_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_payments', 'order_id', 'unmatched', count(*) FROM order_payments
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_reviews', 'order_id', 'unmatched', count(*) FROM order_reviews
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'seller_id', 'unmatched', count(*) FROM order_lines
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
UNION ALL
SELECT 'order_lines', 'product_id', 'unmatched', count(*) FROM order_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'products', 'product_category_name', 'unmatched', count(*) FROM products
WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL)
UNION ALL
SELECT 'shop_orders', '', 'repeated_row', (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL
SELECT 'order_lines', '', 'repeated_row', (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
UNION ALL
SELECT 'order_payments', '', 'repeated_row', (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
UNION ALL
SELECT 'order_reviews', '', 'repeated_row', (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
UNION ALL
SELECT 'buyers', '', 'repeated_row', (SELECT count(*) FROM buyers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers))
UNION ALL
SELECT 'sellers', '', 'repeated_row', (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers))
UNION ALL
SELECT 'products', '', 'repeated_row', (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL
SELECT 'category_names', '', 'repeated_row', (SELECT count(*) FROM category_names) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names))
