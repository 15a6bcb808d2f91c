-- uses: source_delivery_features
SELECT coalesce(c.event_date, d.event_date) AS event_date, coalesce(c.n, 0) AS orders_created,
       coalesce(d.n, 0) AS orders_delivered, coalesce(d.late, 0) AS late_deliveries
FROM (SELECT created_date AS event_date, count(*) AS n FROM source_delivery_features GROUP BY 1) c
FULL OUTER JOIN (SELECT delivered_date AS event_date, count(*) AS n, count(*) FILTER (WHERE is_late = 1) AS late
                 FROM source_delivery_features WHERE delivered GROUP BY 1) d
  ON c.event_date = d.event_date
WHERE coalesce(c.event_date, d.event_date) IS NOT NULL
