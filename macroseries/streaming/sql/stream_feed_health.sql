SELECT date_trunc('hour', fetched_at) AS hour_start,
    coalesce(series_kind, 'unregistered') AS series_kind,
    sum(copies)::BIGINT AS received, count(*) AS records,
    count(*) FILTER (coalesce(raw_date, '') = '') AS missing_dates,
    count(*) FILTER (raw_date <> '' AND obs_date IS NULL) AS malformed_dates,
    count(*) FILTER (value IS NULL) AS bad_values,
    count(obs_date) FILTER (value IS NOT NULL) AS valid_records
FROM ${typed_feed} LEFT JOIN series_registry USING (series_id)
GROUP BY ALL
