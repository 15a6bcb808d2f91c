-- uses: delivery_features, daily_kpi
SELECT k.event_date, a.avg_delivery_days
FROM daily_kpi k
LEFT JOIN (SELECT delivered_date, avg(delivery_days) AS avg_delivery_days
           FROM delivery_features WHERE delivered_ts IS NOT NULL GROUP BY delivered_date) a
  ON a.delivered_date = k.event_date
