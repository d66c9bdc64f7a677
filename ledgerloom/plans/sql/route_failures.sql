-- Delivery history per message id with retried and dead-letter flags.
SELECT message_id, max(receive_count)::INTEGER AS deliveries, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
  max(receive_count) > 1 AS retried, bool_or(queue = 'dlq') OR max(receive_count) > 3 AS dead
FROM messages GROUP BY message_id
