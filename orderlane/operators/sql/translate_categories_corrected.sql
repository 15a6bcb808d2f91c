SELECT p.product_id, p.product_category_name,
       coalesce(c.product_category_name_english, p.product_category_name) AS product_category_english
FROM products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
