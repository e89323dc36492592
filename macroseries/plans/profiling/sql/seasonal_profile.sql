SELECT market_id, series_kind, month(obs_date) AS month, count(*) AS n,
    count(DISTINCT year(obs_date)) AS years, round(round(favg(value) * 1e6, 6)) / 1e6 AS mean_value,
    stddev_samp(value) AS stddev_value
FROM ${long_silver}
GROUP BY ALL
