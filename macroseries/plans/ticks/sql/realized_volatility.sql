WITH bars AS (
    SELECT market_id, quoted_at::DATE AS obs_date, time_bucket(INTERVAL 5 MINUTE, quoted_at) AS bar,
        last(price ORDER BY quoted_at, tick_id) AS price
    FROM ${distinct_ticks}
    GROUP BY ALL
), moves AS (
    SELECT *, 100 * ln(price / lag(price) OVER day) AS move
    FROM bars
    WINDOW day AS (PARTITION BY market_id, obs_date ORDER BY bar)
)
SELECT market_id, obs_date, count(move) AS returns, sqrt(sum(move * move)) AS volatility,
    max(abs(move)) AS largest_move
FROM moves
GROUP BY ALL
HAVING count(move) > 0
