-- Each quote with its row number, the quote before it, and the change since then.
SELECT market_id, obs_date, fx_quote AS value, row_number() OVER quotes AS row_no,
    lag(obs_date) OVER quotes AS previous_date, lag(fx_quote) OVER quotes AS previous_value,
    round(round((value - previous_value) / nullif(previous_value, 0) * 1e4, 6)) / 100 AS change_pct,
    CASE WHEN value > 0 AND previous_value > 0
        THEN 100 * (value - previous_value) / previous_value END AS return_pct,
    CASE WHEN change_pct >= 2 THEN 'shock_up' WHEN change_pct <= -2 THEN 'shock_down'
        WHEN abs(change_pct) >= 1 THEN 'elevated' ELSE 'normal' END AS regime
FROM silver_fx
WINDOW quotes AS (PARTITION BY market_id ORDER BY obs_date)
