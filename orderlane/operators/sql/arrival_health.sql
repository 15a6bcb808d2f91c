-- uses: checked_messages
SELECT CAST(received_at AS DATE) AS arrival_date,
       count(*) AS messages,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE copy_no > 1) AS redeliveries,
       count(*) FILTER (WHERE copy_no = 1) AS new_events
FROM (SELECT *, CASE WHEN reject_reason IS NULL
                     THEN row_number() OVER (PARTITION BY CASE WHEN reject_reason IS NULL THEN event_id END
                                             ORDER BY received_seq) END AS copy_no
      FROM checked_messages)
GROUP BY 1
