-- The queue after confirming the checkpoint 2026-04-01 00:00:00 UTC.
SELECT entry_id, resource_type, resource_id, updated_at
FROM pending_entries WHERE updated_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'
