-- Last received copy of each attachment name in 2024.
WITH msgs AS (
  SELECT * FROM mail_messages
  WHERE received_at >= TIMESTAMP '2024-01-01 00:00:00' AND contains(lower(subject), lower('Item Feed Adds/Updates'))
),
parts AS (
  SELECT message_id, received_at, (generate_subscripts(payload.parts, 1) - 1)::INT AS part_pos,
         unnest(payload.parts) AS part
  FROM msgs
),
named AS (
  SELECT message_id, received_at, part_pos, part.filename AS filename, part.mimeType AS mime_type,
         part.body.attachmentId AS attachment_id
  FROM parts WHERE part.filename IS NOT NULL AND part.filename <> ''
),
payloads AS (SELECT DISTINCT message_id, attachment_id, data FROM mail_attachments),
extracted AS (
  SELECT n.message_id, n.received_at, n.part_pos, n.filename, n.attachment_id, from_base64(translate(data, '-_', '+/') || repeat('=', CAST((4 - length(data) % 4) % 4 AS INTEGER))) AS content
  FROM named n JOIN payloads a ON a.message_id = n.message_id AND a.attachment_id = n.attachment_id
  WHERE n.attachment_id IS NOT NULL
)
SELECT filename, message_id, part_pos, received_at, attachment_id FROM (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY received_at DESC, message_id DESC, part_pos DESC) AS rn
  FROM extracted
) WHERE rn = 1
