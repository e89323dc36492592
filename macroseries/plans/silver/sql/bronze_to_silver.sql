WITH chosen AS (SELECT * FROM ${snapshot_states} WHERE age = 1 AND usable)
SELECT market_id, series_kind, obs_date, value, snapshot_date IS NOT NULL AS refreshed
FROM ${replaced_silver}
