SELECT market_id, obs_date, year(obs_date) AS year, month(obs_date) AS month, value,
    round(round((value - previous_value) * 1e4, 6)) / 1e4 AS change_abs,
    change_pct,
    round(round(avg(value) OVER (w ROWS 6 PRECEDING) * 1e4, 6)) / 1e4 AS ma_7,
    round(round(avg(value) OVER (w ROWS 29 PRECEDING) * 1e4, 6)) / 1e4 AS ma_30,
    round(round(stddev_samp(value) OVER (w ROWS 29 PRECEDING) * 1e4, 6)) / 1e4 AS volatility_30,
    min(value) OVER (w ROWS 29 PRECEDING) AS min_30,
    max(value) OVER (w ROWS 29 PRECEDING) AS max_30,
    regime,
    (regime LIKE 'shock%')::BIGINT AS stress_flag
FROM ${quote_changes}
WINDOW w AS (PARTITION BY market_id ORDER BY obs_date)
