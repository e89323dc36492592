WITH silver_fx AS (
    SELECT market_id, obs_date, close_price AS fx_quote FROM ${daily_close_from_ticks}
)
SELECT market_id, obs_date, value AS close_price, change_pct, regime, stress_flag
FROM ${daily_fx_fact}
