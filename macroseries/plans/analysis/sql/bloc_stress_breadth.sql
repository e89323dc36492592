SELECT bloc_id, obs_date, count(*) AS markets_quoted,
    count(*) FILTER (change_pct >= 2) AS shocks_up,
    count(*) FILTER (change_pct <= -2) AS shocks_down,
    (shocks_up + shocks_down) / markets_quoted AS stress_share,
    round(round(median(change_pct) * 1e3, 6)) / 1e3 AS median_change_pct
FROM ${quote_changes} JOIN markets USING (market_id)
WHERE bloc_id IS NOT NULL AND change_pct IS NOT NULL
GROUP BY bloc_id, obs_date
