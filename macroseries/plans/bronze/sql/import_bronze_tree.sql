WITH codes AS (
    SELECT series_code, min(series_id) AS series_id FROM series_registry
    GROUP BY series_code HAVING count(*) = 1
),
dated AS (
    SELECT object_key, payload, date_trunc('second', modified_at) AS modified_at,
        try_cast(object_key[-15:-6] AS DATE) AS day
    FROM bronze_snapshots
),
files AS (
    SELECT object_key, series_id, if(series_id IS NULL, NULL, day) AS snapshot_date, modified_at,
        payload
    FROM dated LEFT JOIN codes
        ON object_key = 'bronze/' || series_code || '/' || series_code || '_' || day || '.json'
),
bronze_snapshots AS (SELECT * FROM files WHERE series_id IS NOT NULL)
SELECT object_key, f.series_id, f.snapshot_date, modified_at,
    CASE WHEN f.series_id IS NULL THEN 'unknown_path' WHEN s.age > 1 THEN 'superseded'
        WHEN usable THEN 'cleaned' ELSE 'skipped' END AS status,
    count(value) AS silver_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
    min(value) AS min_value, max(value) AS max_value
FROM files f
LEFT JOIN ${snapshot_states} s USING (series_id, snapshot_date)
LEFT JOIN ${snapshot_values} v ON v.series_id = f.series_id AND v.age = 1 AND s.age = 1 AND usable
GROUP BY ALL
