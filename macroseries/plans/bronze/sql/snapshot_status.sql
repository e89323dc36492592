SELECT r.series_id,
    (SELECT count(*) FROM bronze_snapshots b WHERE b.series_id = r.series_id) AS snapshots,
    snapshot_date, coalesce(state, 'missing') AS status, records,
    if(state = 'ok', valid_dates, 0) AS clean_rows
FROM series_registry r
LEFT JOIN ${snapshot_states} s ON s.series_id = r.series_id AND age = 1
