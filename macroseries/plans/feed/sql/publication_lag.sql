WITH seen AS (
    SELECT series_id, series_kind, last_day(obs_date) AS month_end,
        min(fetched_at::DATE) AS first_seen
    FROM ${valid_feed} JOIN series_registry USING (series_id)
    WHERE series_kind IN ('inflation', 'activity')
    GROUP BY ALL
), lags AS (
    SELECT series_id, series_kind, first_seen - month_end AS days
    FROM seen
    QUALIFY first_seen > min(first_seen) OVER (PARTITION BY series_id)
)
SELECT series_id, series_kind, count(*) AS months, min(days) AS min_lag,
    median(days) AS median_lag, max(days) AS max_lag
FROM lags
GROUP BY ALL
