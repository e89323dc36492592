SELECT market_id, obs_date, previous_date, obs_date - previous_date AS gap_days, value,
    count(*) OVER (PARTITION BY market_id) AS market_gaps
FROM ${quote_changes}
WHERE gap_days > 3
