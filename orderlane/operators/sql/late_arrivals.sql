-- uses: checked_messages
SELECT event_type, count(*) AS messages, count(*) FILTER (WHERE behind > 86400) AS late_messages,
       max(behind) FILTER (WHERE behind > 86400) AS max_lateness_seconds
FROM (SELECT event_type, epoch(max(event_time_ts) OVER (ORDER BY received_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                         - epoch(event_time_ts) AS behind
      FROM checked_messages WHERE event_time_ts IS NOT NULL)
GROUP BY event_type
