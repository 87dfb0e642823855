-- Feed messages received on or after 2024-06-14.
SELECT message_id, received_at, subject FROM mail_messages
WHERE received_at >= TIMESTAMP '2024-06-14 00:00:00' AND contains(lower(subject), lower('Item Feed Adds/Updates'))
