-- The records of the registered series whose newest snapshot has no malformed date.
SELECT series_id, series_kind, obs_date, value
FROM ${snapshot_records} JOIN series_registry USING (series_id)
WHERE age = 1
QUALIFY count(*) FILTER (raw_date <> '' AND obs_date IS NULL) OVER (PARTITION BY series_id) = 0
