-- uses: published_sellers
SELECT seller_id, delivered_orders, late_deliveries, avg_delivery_days,
       CAST(row_number() OVER (ORDER BY late_deliveries DESC, delivered_orders DESC, seller_id) AS INTEGER) AS rank
FROM published_sellers
QUALIFY rank <= 20
