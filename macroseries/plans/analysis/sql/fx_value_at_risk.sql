SELECT market_id, obs_date, change_pct,
    round(round(quantile_cont(change_pct, 0.99) OVER history * 1e4, 6)) / 1e4 AS var_99,
    change_pct > var_99 AS breach
FROM ${quote_changes}
WHERE change_pct IS NOT NULL
WINDOW history AS (
    PARTITION BY market_id ORDER BY obs_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER history = 250
