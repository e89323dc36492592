SELECT market_id, count(*) AS days, arg_min(value, obs_date) AS first_value,
    arg_max(value, obs_date) AS last_value, min(value) AS min_value, max(value) AS max_value,
    count(*) FILTER (stress_flag = 1) AS stress_days,
    count(*) FILTER (regime = 'elevated') AS elevated_days, max(volatility_30) AS max_volatility
FROM ${daily_fx_fact}
WHERE obs_date BETWEEN DATE '2023-10-15' AND DATE '2024-03-15'
GROUP BY market_id
