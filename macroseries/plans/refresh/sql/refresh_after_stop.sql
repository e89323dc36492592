-- The daily fact of a refresh that was never stopped.
WITH refreshed AS ${refreshed_silver},
silver_fx AS (SELECT market_id, obs_date, value AS fx_quote FROM refreshed WHERE series_kind = 'fx')
SELECT * FROM ${daily_fx_fact}
