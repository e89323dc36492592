-- One row per market and month with data: means and sums of the daily series, and the earliest
-- value of the monthly ones.
SELECT market_id, date_trunc('month', obs_date)::DATE AS month_start,
    12 * year(obs_date) + month(obs_date) AS month_no,
    round(round(avg(value) FILTER (series_kind = 'fx') * 1e4, 6)) / 1e4 AS fx_avg,
    nullif(count(*) FILTER (series_kind = 'fx'), 0) AS fx_days,
    round(round(avg(value) FILTER (series_kind = 'rate') * 1e4, 6)) / 1e4 AS rate_avg,
    sum(value) FILTER (series_kind = 'rate') AS rate_total,
    product(1 + value / 100) FILTER (series_kind = 'rate') AS rate_factor,
    arg_min(value, obs_date) FILTER (series_kind = 'inflation') AS first_inflation,
    arg_min(value, obs_date) FILTER (series_kind = 'activity') AS first_activity
FROM ${long_silver}
GROUP BY ALL
