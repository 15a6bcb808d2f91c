-- uses: translate_categories_corrected
SELECT CASE grouping(month, customer_state, product_category) WHEN 3 THEN 'month' WHEN 1 THEN 'state' WHEN 2 THEN 'category' ELSE 'state_category' END AS level,
       month, customer_state, product_category, count(DISTINCT order_id) AS orders, count(*) AS items,
       sum(CAST(price AS DECIMAL(18,2))) AS revenue, sum(CAST(freight_value AS DECIMAL(18,2))) AS freight
FROM (SELECT CAST(date_trunc('month', try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month, b.customer_state,
             p.product_category_english AS product_category, l.*
      FROM (SELECT DISTINCT * FROM order_lines) l
      JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
      LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM buyers) b ON b.customer_id = o.customer_id
      LEFT JOIN (SELECT DISTINCT * FROM translate_categories_corrected) p ON p.product_id = l.product_id
      WHERE regexp_full_match(o.order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL
        AND o.order_status NOT IN ('canceled', 'unavailable'))
GROUP BY GROUPING SETS ((month), (month, customer_state), (month, product_category), (month, customer_state, product_category))
