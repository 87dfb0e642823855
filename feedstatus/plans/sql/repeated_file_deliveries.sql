-- Attachment names in two or more feed messages.
WITH msgs AS (SELECT * FROM mail_messages WHERE contains(lower(subject), lower('Item Feed Adds/Updates'))),
parts AS (
  SELECT message_id, received_at, (generate_subscripts(payload.parts, 1) - 1)::INT AS part_pos,
         unnest(payload.parts) AS part
  FROM msgs
),
named AS (
  SELECT message_id, received_at, part_pos, part.filename AS filename, part.mimeType AS mime_type,
         part.body.attachmentId AS attachment_id
  FROM parts WHERE part.filename IS NOT NULL AND part.filename <> ''
)
SELECT filename, count(DISTINCT message_id) AS messages, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM named GROUP BY 1 HAVING count(DISTINCT message_id) >= 2
