-- uses: id_maps
-- Created and answered events of every review row.
SELECT x.e.event_type AS event_type, x.e.event_time AS event_time,
       mo.readable_id AS order_id, x.order_id AS original_order_id, x.review_id AS original_review_id,
       mr.readable_id AS review_id, x.e.review_score AS review_score
FROM (
    SELECT r.*, unnest([
        {'event_type': 'REVIEW_CREATED',
         'event_time': CASE WHEN regexp_full_match(r.review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(r.review_creation_date, '%Y-%m-%d %H:%M:%S') END,
         'review_score': r.review_score},
        {'event_type': 'REVIEW_ANSWERED',
         'event_time': CASE WHEN regexp_full_match(r.review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(r.review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END,
         'review_score': CAST(NULL AS INTEGER)}
    ]) AS e
    FROM order_reviews r
) x
LEFT JOIN id_maps mo ON mo.map_name = 'order' AND mo.original_id = x.order_id
LEFT JOIN id_maps mr ON mr.map_name = 'review' AND mr.original_id = x.review_id
WHERE x.e.event_time IS NOT NULL
