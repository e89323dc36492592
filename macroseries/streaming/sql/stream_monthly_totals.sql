SELECT series_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS days,
    round(round(avg(value) * 1e4, 6)) / 1e4 AS mean_value,
    round(round(sum(value) * 1e4, 6)) / 1e4 AS sum_value, max(obs_date) AS last_date
FROM ${stream_clean_feed}
GROUP BY ALL
