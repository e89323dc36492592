SELECT series_id, obs_date, value, fetched_at, record_id
FROM ${valid_feed}
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC, record_id) = 1
