SELECT market_id, obs_date, return_pct,
    sqrt(list_reduce(
        list(return_pct * return_pct) OVER (PARTITION BY market_id ORDER BY obs_date),
        lambda variance, square: 0.94 * variance + 0.06 * square
    )) AS volatility
FROM ${quote_changes}
WHERE return_pct IS NOT NULL
