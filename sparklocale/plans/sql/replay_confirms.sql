-- Confirms applied in arrival order: entries each one cleared and the queue size after it.
WITH decoded AS (
  SELECT r.*,
         translate(replace(cursor_raw, '=', ''), '-_', '+/') AS b64
  FROM api_requests r
),
parsed AS (
  SELECT d.*,
         CASE WHEN regexp_full_match(cursor_raw, '[A-Za-z0-9_-]*={0,2}') AND length(b64) % 4 <> 1
              THEN try(decode(from_base64(b64 || repeat('=', CAST((4 - length(b64) % 4) % 4 AS INTEGER))))) END AS js
  FROM decoded d
),
cursors AS (
  SELECT p.*,
         CASE WHEN json_valid(js) AND json_type(js) = 'OBJECT'
                   AND json_type(js, '$.type') = 'VARCHAR' AND json_type(js, '$.id') = 'VARCHAR'
                   AND json_extract_string(js, '$.type') <> '' AND json_extract_string(js, '$.id') <> ''
              THEN true ELSE false END AS ok,
         json_extract_string(js, '$.type') AS ctype, json_extract_string(js, '$.id') AS cid
  FROM parsed p
),
confirms AS (
  SELECT request_id, requested_at, CASE WHEN ok THEN try_cast(cid AS TIMESTAMPTZ) END AS t
  FROM cursors WHERE endpoint = 'confirm-resources-sync'
),
running AS (
  SELECT request_id, requested_at,
         max(t) OVER (ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
         max(t) OVER (ORDER BY requested_at, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM confirms
)
SELECT request_id,
       (SELECT count(*) FROM pending_entries e WHERE e.updated_at <= r.upto)
         - (SELECT count(*) FROM pending_entries e WHERE e.updated_at <= r.before) AS cleared,
       (SELECT count(*) FROM pending_entries) - (SELECT count(*) FROM pending_entries e WHERE e.updated_at <= r.upto) AS remaining
FROM running r
