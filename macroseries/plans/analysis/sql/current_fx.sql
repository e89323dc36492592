WITH last_month AS (
    SELECT * FROM silver_fx
    QUALIFY obs_date >= date_trunc('month', max(obs_date) OVER (PARTITION BY market_id))
)
SELECT market_id, max(obs_date) AS last_date, arg_max(fx_quote, obs_date) AS last_quote,
    max(fx_quote) AS month_high, first(obs_date ORDER BY fx_quote DESC, obs_date) AS high_date,
    min(fx_quote) AS month_low, first(obs_date ORDER BY fx_quote, obs_date) AS low_date
FROM last_month
GROUP BY market_id
