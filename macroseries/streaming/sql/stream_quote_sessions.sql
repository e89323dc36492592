WITH marked AS (
    SELECT *, quoted_at > lag(quoted_at) OVER (PARTITION BY market_id ORDER BY quoted_at, tick_id)
        + INTERVAL 60 MINUTE AS starts
    FROM ${distinct_ticks}
), numbered AS (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY market_id ORDER BY quoted_at, tick_id) AS spell
    FROM marked
)
SELECT market_id, min(quoted_at) AS started_at, max(quoted_at) AS ended_at, count(*) AS ticks,
    min(price) AS low_price, max(price) AS high_price
FROM numbered
GROUP BY market_id, spell
