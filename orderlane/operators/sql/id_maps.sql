-- Distinct non-blank source ids of six kinds, numbered in code-point order per kind.
SELECT map_name, original_id,
       printf('%s-%06d',
              CASE map_name WHEN 'order' THEN 'ORD' WHEN 'customer' THEN 'CUST' WHEN 'customer_unique' THEN 'CU'
                            WHEN 'seller' THEN 'SEL' WHEN 'product' THEN 'PROD' WHEN 'review' THEN 'REV' END,
              row_number() OVER (PARTITION BY map_name ORDER BY original_id)) AS readable_id
FROM (SELECT DISTINCT 'order' AS map_name, order_id AS original_id FROM shop_orders WHERE regexp_matches(order_id, '\S')
      UNION SELECT DISTINCT 'customer', customer_id FROM buyers WHERE regexp_matches(customer_id, '\S')
      UNION SELECT DISTINCT 'customer_unique', customer_unique_id FROM buyers WHERE regexp_matches(customer_unique_id, '\S')
      UNION SELECT DISTINCT 'seller', seller_id FROM sellers WHERE regexp_matches(seller_id, '\S')
      UNION SELECT DISTINCT 'product', product_id FROM products WHERE regexp_matches(product_id, '\S')
      UNION SELECT DISTINCT 'review', review_id FROM order_reviews WHERE regexp_matches(review_id, '\S'))
