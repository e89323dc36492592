WITH quotes AS ${quote_changes},
moves AS (
    SELECT market_id, obs_date AS move_date,
        daily_rate - lag(daily_rate) OVER (PARTITION BY market_id ORDER BY obs_date) AS step
    FROM silver_rate
    QUALIFY step <> 0
), paths AS (
    SELECT m.*, base.obs_date AS base_date, later.row_no - base.row_no AS ahead,
        round(round((later.value / nullif(base.value, 0) - 1) * 1e4, 6)) / 100 AS fx_change
    FROM moves m
    ASOF JOIN quotes base ON base.market_id = m.market_id AND move_date > base.obs_date
    JOIN quotes later
        ON later.market_id = m.market_id AND later.row_no - base.row_no BETWEEN 0 AND 20
)
SELECT market_id, move_date, if(step > 0, 'tightening', 'easing') AS direction,
    round(round(step * 1e6, 6)) / 1e6 AS rate_change, base_date,
    max(fx_change) FILTER (ahead = 1) AS fx_change_1,
    max(fx_change) FILTER (ahead = 5) AS fx_change_5,
    max(fx_change) FILTER (ahead = 20) AS fx_change_20
FROM paths
GROUP BY ALL
