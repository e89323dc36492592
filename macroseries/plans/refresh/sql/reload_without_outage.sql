WITH whole AS ${long_silver},
trimmed AS (
    SELECT whole.* FROM whole LEFT JOIN series_registry USING (market_id, series_kind)
    WHERE lookback_years IS NULL
        OR obs_date BETWEEN DATE '2025-01-13' - 365 * lookback_years AND DATE '2025-01-13'
)
(WITH long_form AS (FROM whole) SELECT 'failed' AS phase, * FROM ${published_totals})
UNION ALL
(WITH long_form AS (FROM trimmed) SELECT 'reloaded', * FROM ${published_totals})
