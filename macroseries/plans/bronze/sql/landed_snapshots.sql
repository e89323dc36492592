-- The bronze store after the recorded answers have been landed.
WITH fetched AS (
    SELECT series_id, requested_at::DATE AS snapshot_date, requested_at AS modified_at,
        body AS payload, 'fetched' AS origin,
        'bronze/' || series_code || '/' || series_code || '_' || snapshot_date || '.json'
            AS object_key
    FROM api_responses JOIN series_registry USING (series_id)
    WHERE http_status < 400 AND wait_ms <= 15000 AND json_valid(body)
    QUALIFY row_number() OVER (
        PARTITION BY series_id, snapshot_date ORDER BY requested_at DESC, response_id DESC
    ) = 1
)
SELECT * FROM fetched
UNION ALL BY NAME
SELECT *, 'kept' AS origin FROM bronze_snapshots ANTI JOIN fetched USING (series_id, snapshot_date)
