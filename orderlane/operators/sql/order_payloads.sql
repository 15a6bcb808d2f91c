-- uses: order_payloads_full
SELECT p_order_id AS order_id, p_customer_id AS customer_id, p_customer_unique_id AS customer_unique_id,
       p_seller_id AS seller_id, p_product_id AS product_id,
       customer_city, customer_state, seller_city, seller_state,
       product_category_english AS product_category,
       order_id AS original_order_id, customer_id AS original_customer_id, seller_id AS original_seller_id,
       product_id AS original_product_id, order_status AS original_order_status,
       p_estimated_delivery_date AS estimated_delivery_date,
       total_price, total_freight, CAST(item_count AS INTEGER) AS item_count
FROM order_payloads_full
