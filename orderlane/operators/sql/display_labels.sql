-- uses: order_state
SELECT kind, raw_value,
       CASE WHEN raw_value IS NULL OR raw_value = '' THEN ''
            ELSE array_to_string(list_transform(string_split(lower(raw_value), '_'),
                                                lambda p: upper(left(p, 1)) || substr(p, 2)), ' ')
       END AS label
FROM (SELECT DISTINCT 'event_type' AS kind, event_type AS raw_value FROM event_messages
      UNION
      SELECT DISTINCT 'status' AS kind, status AS raw_value FROM order_state)
