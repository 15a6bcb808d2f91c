-- uses: checked_messages
-- Every message with typed payload fields (NULL when the payload is not one JSON object).
SELECT c.*,
       CASE WHEN payload_ok THEN json_extract_string(payload_json, '$.customer_id') END AS customer_id,
       CASE WHEN payload_ok THEN json_extract_string(payload_json, '$.seller_id') END AS seller_id,
       CASE WHEN payload_ok THEN json_extract_string(payload_json, '$.product_id') END AS product_id,
       CASE WHEN payload_ok THEN json_extract_string(payload_json, '$.customer_state') END AS customer_state,
       CASE WHEN payload_ok THEN json_extract_string(payload_json, '$.product_category') END AS product_category,
       CASE WHEN payload_ok THEN json_extract_string(payload_json, '$.original_order_status') END AS original_order_status,
       CASE WHEN payload_ok AND regexp_full_match(json_extract_string(payload_json, '$.estimated_delivery_date'),
                                                  '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(json_extract_string(payload_json, '$.estimated_delivery_date'), '%Y-%m-%d %H:%M:%S')
       END AS estimated_delivery_date,
       CASE WHEN payload_ok THEN try_cast(try_cast(json_extract_string(payload_json, '$.total_price') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END AS total_price,
       CASE WHEN payload_ok THEN try_cast(try_cast(json_extract_string(payload_json, '$.total_freight') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END AS total_freight,
       CASE WHEN payload_ok AND try_cast(json_extract_string(payload_json, '$.item_count') AS DECIMAL(38,10))
                                = floor(try_cast(json_extract_string(payload_json, '$.item_count') AS DECIMAL(38,10)))
            THEN try_cast(try_cast(json_extract_string(payload_json, '$.item_count') AS DECIMAL(38,10)) AS INTEGER) END AS item_count,
       CASE WHEN payload_ok THEN json_extract_string(payload_json, '$.payment_type') END AS payment_type,
       CASE WHEN payload_ok THEN try_cast(try_cast(json_extract_string(payload_json, '$.payment_value') AS DECIMAL(38,10)) AS DECIMAL(18,2)) END AS payment_value,
       CASE WHEN payload_ok AND try_cast(json_extract_string(payload_json, '$.payment_installments') AS DECIMAL(38,10))
                                = floor(try_cast(json_extract_string(payload_json, '$.payment_installments') AS DECIMAL(38,10)))
            THEN try_cast(try_cast(json_extract_string(payload_json, '$.payment_installments') AS DECIMAL(38,10)) AS INTEGER) END AS payment_installments,
       CASE WHEN payload_ok THEN json_extract_string(payload_json, '$.terminal_status') END AS terminal_status,
       CASE WHEN payload_ok THEN json_extract_string(payload_json, '$.review_id') END AS review_id,
       CASE WHEN payload_ok AND try_cast(json_extract_string(payload_json, '$.review_score') AS DECIMAL(38,10))
                                = floor(try_cast(json_extract_string(payload_json, '$.review_score') AS DECIMAL(38,10)))
            THEN try_cast(try_cast(json_extract_string(payload_json, '$.review_score') AS DECIMAL(38,10)) AS INTEGER) END AS review_score
FROM checked_messages c
