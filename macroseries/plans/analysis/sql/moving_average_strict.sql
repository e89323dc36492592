SELECT market_id, obs_date, fx_quote AS value,
    CASE WHEN row_number() OVER w >= 7
        THEN round_even(round(avg(value) OVER (w ROWS 6 PRECEDING) * 1e4, 6), 0) / 1e4 END AS ma_7,
    CASE WHEN row_number() OVER w >= 30
        THEN round_even(round(avg(value) OVER (w ROWS 29 PRECEDING) * 1e4, 6), 0) / 1e4 END AS ma_30
FROM silver_fx
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
