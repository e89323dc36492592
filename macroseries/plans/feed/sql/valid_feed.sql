-- The distinct feed records that have both a date and a number.
SELECT record_id, series_id, fetched_at, obs_date, value
FROM ${typed_feed}
WHERE obs_date IS NOT NULL AND value IS NOT NULL
