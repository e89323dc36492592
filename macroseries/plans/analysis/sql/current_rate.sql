WITH recent AS (
    SELECT * FROM silver_rate QUALIFY obs_date > max(obs_date) OVER (PARTITION BY market_id) - 30
)
SELECT market_id, max(obs_date) AS last_date, arg_max(daily_rate, obs_date) AS last_rate,
    count(*) AS observations, round(round(avg(daily_rate) * 1e6, 6)) / 1e6 AS mean_30d,
    round(round(sum(daily_rate) * 1e6, 6)) / 1e6 AS sum_30d
FROM recent
GROUP BY market_id
