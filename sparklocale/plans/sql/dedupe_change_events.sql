-- Each event once, with its number of deliveries and whether it arrived over an hour late.
SELECT event_id, any_value(resource_type) AS resource_type, any_value(resource_id) AS resource_id,
       any_value(changed_at) AS changed_at, any_value(received_at) AS received_at,
       CAST(count(*) AS INTEGER) AS n_deliveries,
       any_value(received_at) > any_value(changed_at) + INTERVAL 1 HOUR AS is_late
FROM change_events GROUP BY event_id
