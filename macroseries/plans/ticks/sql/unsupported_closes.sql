SELECT market_id, obs_date, fx_quote AS value, low_price, high_price,
    round(round((value / if(value < low_price, low_price, high_price) - 1) * 1e4, 6)) / 100
        AS distance_pct
FROM silver_fx JOIN ${daily_close_from_ticks} USING (market_id, obs_date)
WHERE value NOT BETWEEN low_price AND high_price AND abs(distance_pct) >= 0.5
