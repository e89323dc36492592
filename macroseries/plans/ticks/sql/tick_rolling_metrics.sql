SELECT *, row_number() OVER w - 1 AS position,
    round(round((price - lag(price) OVER w) * 1e4, 6)) / 1e4 AS change_abs,
    round(round(avg(price) OVER (w ROWS 6 PRECEDING) * 1e4, 6)) / 1e4 AS ma_7,
    round(round(avg(price) OVER (w ROWS 29 PRECEDING) * 1e4, 6)) / 1e4 AS ma_30,
    round(round(stddev_samp(price) OVER (w ROWS 29 PRECEDING) * 1e4, 6)) / 1e4 AS volatility_30,
    min(price) OVER (w ROWS 29 PRECEDING) AS min_30,
    max(price) OVER (w ROWS 29 PRECEDING) AS max_30
FROM ${distinct_ticks}
WINDOW w AS (PARTITION BY market_id ORDER BY quoted_at, tick_id)
