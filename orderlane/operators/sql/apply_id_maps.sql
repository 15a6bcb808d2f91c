-- uses: id_maps
SELECT o.order_id AS original_order_id, mo.readable_id AS order_id,
       o.customer_id AS original_customer_id, mc.readable_id AS customer_id,
       mu.readable_id AS customer_unique_id
FROM shop_orders o
LEFT JOIN id_maps mo ON mo.map_name = 'order' AND mo.original_id = o.order_id
LEFT JOIN id_maps mc ON mc.map_name = 'customer' AND mc.original_id = o.customer_id
LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM buyers) b ON b.customer_id = o.customer_id
LEFT JOIN id_maps mu ON mu.map_name = 'customer_unique' AND mu.original_id = b.customer_unique_id
