SELECT market_id, obs_date, ma_7, ma_30, round(round((ma_7 - ma_30) * 1e4, 6)) / 1e4 AS spread,
    sign(spread)::BIGINT AS trend,
    coalesce(trend = -lag(nullif(trend, 0) IGNORE NULLS) OVER days, false) AS crossed
FROM ${daily_fx_fact}
WINDOW days AS (PARTITION BY market_id ORDER BY obs_date)
