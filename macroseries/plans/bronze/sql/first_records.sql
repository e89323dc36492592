SELECT series_id, ordinal, snapshot_date, records, raw_date, value
FROM ${snapshot_records}
WHERE age = 1 AND ordinal < 5
