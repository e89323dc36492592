SELECT market_id, quoted_at::DATE AS obs_date,
    first(price ORDER BY quoted_at, tick_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY quoted_at, tick_id) AS close_price,
    avg(price) AS mean_price, max(quoted_at) AS closed_at, count(*) AS ticks
FROM ${distinct_ticks}
GROUP BY ALL
