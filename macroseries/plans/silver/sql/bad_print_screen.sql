SELECT *, median(value) OVER neighbours AS local_median
FROM ${long_silver}
WHERE series_kind IN ('fx', 'activity')
WINDOW neighbours AS (
    PARTITION BY market_id, series_kind ORDER BY obs_date
    ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW
)
QUALIFY count(value) OVER neighbours >= 4
    AND round(abs(value - local_median), 8) > round(abs(local_median) / 4, 8)
