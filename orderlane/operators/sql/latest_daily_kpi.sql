-- uses: daily_kpi
SELECT event_date, orders_created, orders_delivered, late_deliveries,
       CAST(row_number() OVER (ORDER BY event_date DESC) AS INTEGER) AS rank
FROM daily_kpi
QUALIFY rank <= 30
