-- Every distinct attachment payload decoded, with a size check.
WITH d AS (SELECT DISTINCT message_id, attachment_id, data, size FROM mail_attachments)
SELECT message_id, attachment_id, from_base64(translate(data, '-_', '+/') || repeat('=', CAST((4 - length(data) % 4) % 4 AS INTEGER))) AS content, octet_length(from_base64(translate(data, '-_', '+/') || repeat('=', CAST((4 - length(data) % 4) % 4 AS INTEGER)))) = size AS size_ok FROM d
