-- uses: delivery_features
SELECT created_date AS event_date, count(*) AS orders_created FROM delivery_features GROUP BY created_date
