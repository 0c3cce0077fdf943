-- Each poll page's ids per resource type, in page order.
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
polls AS (
  SELECT request_id, CASE WHEN NOT regexp_full_match(trim(limit_raw, ' '), '[+-]?[0-9]+') OR limit_raw IS NULL THEN 100
            WHEN CAST(trim(limit_raw, ' ') AS HUGEINT) < 1 THEN 100
            WHEN CAST(trim(limit_raw, ' ') AS HUGEINT) > 1000 THEN 1000
            ELSE CAST(trim(limit_raw, ' ') AS INTEGER) END AS lim, CASE WHEN ok THEN try_cast(cid AS TIMESTAMPTZ) END AS after
  FROM cursors WHERE endpoint = 'resources-sync'
),
ranked AS (
  SELECT p.request_id, e.resource_type, e.resource_id, p.lim,
         row_number() OVER (PARTITION BY p.request_id ORDER BY e.updated_at, e.resource_type, e.resource_id, e.entry_id) - 1 AS pos
  FROM polls p JOIN pending_entries e ON p.after IS NULL OR e.updated_at > p.after
)
SELECT request_id, resource_type, list(resource_id ORDER BY pos) AS ids, CAST(count(*) AS INTEGER) AS n
FROM ranked WHERE pos < lim GROUP BY request_id, resource_type
