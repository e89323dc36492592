SELECT series_id, snapshot_date, ordinal, raw_date, obs_date, value FROM ${snapshot_records}
