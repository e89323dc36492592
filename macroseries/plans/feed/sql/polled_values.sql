-- The one value that each poll gave an observation.
SELECT series_id, obs_date, fetched_at, value
FROM ${valid_feed}
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date, fetched_at ORDER BY record_id) = 1
