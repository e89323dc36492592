WITH fx (market_id, fx_date, fx_quote) AS (
    SELECT market_id, max(obs_date), arg_max(fx_quote, obs_date) FROM silver_fx GROUP BY 1
), rate (market_id, rate_date, daily_rate) AS (
    SELECT market_id, max(obs_date), arg_max(daily_rate, obs_date) FROM silver_rate GROUP BY 1
), inflation (market_id, inflation_date, inflation_pct) AS (
    SELECT market_id, max(obs_date), arg_max(inflation_pct, obs_date)
    FROM silver_inflation GROUP BY 1
), activity (market_id, activity_date, activity_index) AS (
    SELECT market_id, max(obs_date), arg_max(activity_index, obs_date)
    FROM silver_activity GROUP BY 1
)
SELECT *, max(fx_date) OVER () - fx_date AS fx_stale_days
FROM (SELECT market_id, market_name FROM markets)
FULL JOIN fx USING (market_id)
FULL JOIN rate USING (market_id)
FULL JOIN inflation USING (market_id)
FULL JOIN activity USING (market_id)
