-- Bangkok wall time (UTC+7) of every distinct event instant.
SELECT DISTINCT event_id, ts, CAST(timezone('UTC', ts) AS TIMESTAMP) + INTERVAL 7 HOUR AS local_ts
FROM app_events
