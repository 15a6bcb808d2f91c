SELECT order_id,
       CAST(coalesce(sum(CAST(payment_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS payment_value,
       CASE WHEN count(payment_type) > 0
            THEN array_to_string(list_sort(list_distinct(list(payment_type) FILTER (WHERE payment_type IS NOT NULL))), ',')
       END AS payment_type,
       max(payment_installments) AS payment_installments
FROM order_payments
GROUP BY order_id
