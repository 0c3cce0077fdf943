-- Paging arguments of every request as the API reads them.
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
)
SELECT request_id, endpoint,
       CASE WHEN endpoint IN ('resources', 'resources-sync') THEN CAST(CASE WHEN NOT regexp_full_match(trim(limit_raw, ' '), '[+-]?[0-9]+') OR limit_raw IS NULL THEN 100
            WHEN CAST(trim(limit_raw, ' ') AS HUGEINT) < 1 THEN 100
            WHEN CAST(trim(limit_raw, ' ') AS HUGEINT) > 1000 THEN 1000
            ELSE CAST(trim(limit_raw, ' ') AS INTEGER) END AS INTEGER) END AS "limit",
       CASE WHEN ok THEN ctype END AS cursor_type,
       CASE WHEN ok THEN cid END AS cursor_id,
       CASE WHEN cursor_raw IS NULL OR cursor_raw = '' THEN 'absent' WHEN ok THEN 'valid' ELSE 'malformed' END AS cursor_status
FROM cursors
