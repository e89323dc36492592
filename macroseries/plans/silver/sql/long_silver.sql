-- The four silver tables stacked into the long form.
SELECT market_id, 'fx' AS series_kind, obs_date, fx_quote AS value FROM silver_fx
UNION ALL SELECT market_id, 'rate', obs_date, daily_rate FROM silver_rate
UNION ALL SELECT market_id, 'inflation', obs_date, inflation_pct FROM silver_inflation
UNION ALL SELECT market_id, 'activity', obs_date, activity_index FROM silver_activity
