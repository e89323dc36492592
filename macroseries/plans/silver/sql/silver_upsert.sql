WITH fed AS (
    SELECT market_id, series_kind, obs_date, value
    FROM ${stream_clean_feed} JOIN series_registry USING (series_id)
)
SELECT market_id, series_kind, obs_date, coalesce(fed.value, held.value) AS value,
    held.value AS old_value,
    CASE WHEN fed.value IS NULL THEN 'kept' WHEN held.value IS NULL THEN 'inserted'
        WHEN fed.value = held.value THEN 'unchanged' ELSE 'updated' END AS action
FROM ${long_silver} held FULL JOIN fed USING (market_id, series_kind, obs_date)
