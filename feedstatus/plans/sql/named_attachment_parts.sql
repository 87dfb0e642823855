-- Every message's top-level parts with a file name.
WITH msgs AS (SELECT * FROM mail_messages),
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
SELECT message_id, part_pos, filename, mime_type, attachment_id FROM named
