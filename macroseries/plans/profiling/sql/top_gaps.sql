SELECT market_id,
    row_number() OVER (PARTITION BY market_id ORDER BY gap_days DESC, obs_date) AS position,
    obs_date, previous_date, gap_days, value
FROM ${long_gaps}
QUALIFY position <= 5
