-- uses: order_state
SELECT * FROM order_state WHERE order_id IN ('ORD-000001', 'ORD-000000', 'ord-000002')
