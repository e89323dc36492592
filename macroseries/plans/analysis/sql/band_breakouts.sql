WITH banded AS (
    SELECT market_id, obs_date, value, lag(min_30) OVER days AS support,
        lag(max_30) OVER days AS resistance, lead(value, 5) OVER days AS value_after_5
    FROM ${daily_fx_fact}
    WINDOW days AS (PARTITION BY market_id ORDER BY obs_date)
    QUALIFY row_number() OVER days > 30
)
SELECT market_id, obs_date, value, if(value > resistance, 'up', 'down') AS direction, support,
    resistance, value_after_5,
    if(direction = 'up', value_after_5 > resistance, value_after_5 < support) AS held
FROM banded
WHERE value NOT BETWEEN support AND resistance
