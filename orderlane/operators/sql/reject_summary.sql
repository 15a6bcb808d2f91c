-- uses: checked_messages
SELECT reject_reason, count(*) AS rejected_messages, min(received_seq) AS first_received_seq,
       max(received_seq) AS last_received_seq
FROM checked_messages
WHERE reject_reason IS NOT NULL
GROUP BY reject_reason
