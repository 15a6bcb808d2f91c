-- uses: delivery_features_corrected
SELECT created_date AS event_date, count(*) AS orders_created FROM delivery_features_corrected GROUP BY created_date
