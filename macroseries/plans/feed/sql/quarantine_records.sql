SELECT record_id, series_id, fetched_at, raw_date, raw_value,
    CASE WHEN coalesce(raw_date, '') = '' THEN 'missing_date'
        WHEN obs_date IS NULL THEN 'malformed_date'
        WHEN coalesce(raw_value, '') = '' THEN 'missing_value'
        ELSE 'not_a_number' END AS reason
FROM ${typed_feed}
WHERE obs_date IS NULL OR value IS NULL
