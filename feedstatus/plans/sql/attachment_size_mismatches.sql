-- Exports whose data holds another number of bytes than the stated size.
WITH sized AS (
  SELECT *, coalesce(length(regexp_replace(data, '[^A-Za-z0-9_+/-]', '', 'g')), 0) * 3 // 4 AS decoded_size
  FROM attachment_exports
)
SELECT s.export_id, s.message_id, s.attachment_id, s.exported_at, s.size, s.decoded_size,
       s.size - s.decoded_size AS missing_bytes, m.received_at, m.sender, m.subject
FROM sized s LEFT JOIN mail_messages m ON m.message_id = s.message_id
WHERE s.size <> s.decoded_size
