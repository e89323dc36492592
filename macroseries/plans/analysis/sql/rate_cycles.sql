WITH steps AS (
    SELECT *, lag(daily_rate) OVER (PARTITION BY market_id ORDER BY obs_date) AS old_rate,
        if(daily_rate > old_rate, 'tightening', 'easing') AS direction
    FROM silver_rate
    QUALIFY daily_rate <> old_rate
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY obs_date)
        - row_number() OVER (PARTITION BY market_id, direction ORDER BY obs_date) AS island
    FROM steps
)
SELECT market_id, min(obs_date) AS start_date, max(obs_date) AS end_date, direction,
    count(*) AS moves, arg_min(old_rate, obs_date) AS rate_before,
    arg_max(daily_rate, obs_date) AS rate_after
FROM islands
GROUP BY market_id, direction, island
