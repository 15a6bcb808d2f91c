-- uses: enrich_orders, id_maps
-- Enriched rows with their readable ids and base payload fields.
SELECT e.*,
       mo.readable_id AS p_order_id, mc.readable_id AS p_customer_id, mu.readable_id AS p_customer_unique_id,
       ms.readable_id AS p_seller_id, mp.readable_id AS p_product_id,
       CASE WHEN regexp_full_match(e.order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(e.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS p_estimated_delivery_date
FROM enrich_orders e
LEFT JOIN id_maps mo ON mo.map_name = 'order' AND mo.original_id = e.order_id
LEFT JOIN id_maps mc ON mc.map_name = 'customer' AND mc.original_id = e.customer_id
LEFT JOIN id_maps mu ON mu.map_name = 'customer_unique' AND mu.original_id = e.customer_unique_id
LEFT JOIN id_maps ms ON ms.map_name = 'seller' AND ms.original_id = e.seller_id
LEFT JOIN id_maps mp ON mp.map_name = 'product' AND mp.original_id = e.product_id
