-- Silver with the snapshots in `chosen`, which the including query defines, in place of old rows.
WITH replaced AS (
    SELECT series_id, snapshot_date, market_id, series_kind
    FROM chosen JOIN series_registry USING (series_id)
)
SELECT market_id, series_kind, obs_date, value, snapshot_date
FROM replaced JOIN ${snapshot_values} USING (series_id, snapshot_date)
UNION ALL
SELECT *, NULL FROM ${long_silver} ANTI JOIN replaced USING (market_id, series_kind)
