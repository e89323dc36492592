SELECT market_id, series_kind, grain, date_trunc(grain, obs_date)::DATE AS period_start,
    count(*) AS n, round(round(fsum(value) * 1e4, 6)) / 1e4 AS sum_value,
    round(round(favg(value) * 1e4, 6)) / 1e4 AS mean_value,
    min(value) AS min_value, max(value) AS max_value,
    arg_min(value, obs_date) AS first_value, arg_max(value, obs_date) AS last_value
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM ${long_silver})
GROUP BY ALL
