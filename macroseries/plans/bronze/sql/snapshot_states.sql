-- What cleaning would make of each snapshot.
WITH contents AS (
    SELECT series_id, snapshot_date,
        count(*) FILTER (raw_date <> '' AND obs_date IS NULL) AS malformed,
        count(DISTINCT obs_date) FILTER (value IS NOT NULL) AS valid_dates
    FROM ${snapshot_records}
    GROUP BY ALL
)
SELECT series_id, snapshot_date, age, records, valid_dates,
    CASE WHEN json(document)::VARCHAR IN ('[]', '{}') THEN 'empty'
        WHEN is_record_array IS NOT TRUE THEN 'unreadable'
        WHEN malformed > 0 THEN 'bad_date'
        WHEN valid_dates = 0 THEN 'no_valid_record'
        ELSE 'ok' END AS state,
    state IN ('ok', 'no_valid_record') AS usable
FROM ${snapshot_documents} LEFT JOIN contents USING (series_id, snapshot_date)
