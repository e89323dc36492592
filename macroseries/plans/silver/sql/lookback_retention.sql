WITH judged AS (
    SELECT series_id, obs_date, DATE '2025-01-13' - 365 * lookback_years AS window_start,
        obs_date BETWEEN window_start AND DATE '2025-01-13' AS kept
    FROM series_registry LEFT JOIN ${long_silver} USING (market_id, series_kind)
)
SELECT series_id, window_start, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS dropped_rows, min(obs_date) FILTER (kept) AS first_date,
    max(obs_date) FILTER (kept) AS last_date
FROM judged
GROUP BY ALL
