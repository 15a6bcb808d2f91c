-- uses: event_feed
SELECT consumer, count(*) AS messages_received, count(DISTINCT event_id) AS distinct_events
FROM event_feed, (VALUES ('state'), ('timeline')) c(consumer)
GROUP BY consumer
