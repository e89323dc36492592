WITH known AS (SELECT * FROM observation_feed WHERE fetched_at <= TIMESTAMP '2024-11-15 19:00:00'),
observation_feed AS (SELECT * FROM known),
long_form AS (
    SELECT market_id, series_kind, obs_date, value
    FROM ${stream_clean_feed} JOIN series_registry USING (series_id)
)
SELECT * FROM ${monthly_fact_of_long_form}
