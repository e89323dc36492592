SELECT market_id, obs_date, value, previous_date, previous_value, change_pct
FROM ${quote_changes}
WHERE change_pct > 2
