-- A full rebuild from the merged quotes.
WITH merged AS ${silver_upsert},
silver_fx AS (SELECT market_id, obs_date, value AS fx_quote FROM merged WHERE series_kind = 'fx')
SELECT * FROM ${daily_fx_fact}
